"""Operators that prepare text corpora for training language models.

This package depends on the library's shared helpers, but the rest of the library does not import it.
`jobs` applies each operator to an input directory.
"""
