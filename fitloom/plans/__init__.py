"""Batch jobs that compose operators to transform a folder of source tables into a result."""
