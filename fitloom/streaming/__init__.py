"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each job checkpoints to its output folder. When restarted with the same folder, it resumes from the
checkpoint without losing or duplicating rows. Late-arriving rows are never dropped.
Without an ``interval``, a job processes all available data and returns its table, which suits
scheduled runs. With an ``interval``, it runs continuously.
"""
