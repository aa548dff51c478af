"""Structured Streaming jobs that update tables incrementally.

Each has a ``start_`` function, which takes a streaming DataFrame and returns the running query,
and a job function, which processes all data available in a data folder and returns the result.
Both resume from the checkpoint in ``out``, and replaying a micro-batch is idempotent.
"""
