"""Structured Streaming versions of the recurring jobs.

Each module has a function that starts a query on any streaming DataFrame, and a job that processes the
available files in a feed folder, stops, and returns the result so far. Checkpoints and results are stored
under ``out``, so the next run resumes from there. Results do not depend on arrival order.
"""
