"""Structured Streaming jobs over the dumps and the cleaned exports.

Every job reads a Parquet file stream, checkpoints its progress and state in a
checkpoint folder on shared storage, and writes each micro-batch idempotently:
a batch's output goes to its own ``batch=<id>`` folder with overwrite, so a batch
replayed after a failure replaces, rather than duplicates, its earlier attempt.
"""
