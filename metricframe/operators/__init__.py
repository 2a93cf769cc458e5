"""Reusable DataFrame transformations, independent of storage paths. The jobs in `plans` compose them."""
