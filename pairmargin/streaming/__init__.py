"""Structured Streaming jobs that read from Parquet file sources.

Each job checkpoints to ``<output>/checkpoint``. Restarting a job with the same output directory
resumes from that checkpoint without losing or duplicating rows.
"""
