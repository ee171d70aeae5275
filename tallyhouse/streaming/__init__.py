"""Structured Streaming versions of the incremental loads.

Each stream watches ``<landing_dir>/<feed>`` for Parquet files, checkpoints to the warehouse, and applies its
micro-batches idempotently. It can be stopped and restarted at any point.
"""
