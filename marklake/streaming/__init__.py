"""Structured Streaming jobs.

Each job monitors an input directory, checkpoints its progress and returns the running query. By
default it processes the available data and stops; with a trigger interval in ``every``, such as
``"1 minute"``, it keeps running. Files must appear in the input directory atomically, for example
by being moved there.
"""
