"""Distributed training, where each solver step is computed from an aggregation over all rows."""
