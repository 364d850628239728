"""Operators that prepare text corpora for training language models.

Nothing else in fitloom depends on this package. ``jobs`` applies each operator to source tables.
"""
