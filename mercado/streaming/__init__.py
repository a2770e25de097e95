"""Structured Streaming jobs over arriving order data.

Sources are folders that receive Parquet files; each micro-batch is applied
to its output exactly once, and every job restarts from its checkpoint
without losing or repeating a batch.
"""
