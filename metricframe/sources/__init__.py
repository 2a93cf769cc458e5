"""Batch and streaming readers for the input tables, and writers for results."""
