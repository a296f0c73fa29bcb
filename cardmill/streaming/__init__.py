"""Structured Streaming jobs that incrementally update tables as files arrive.

Each call processes the files added since the last call with the same `target` and returns the
table. Rows may arrive arbitrarily late, so no watermark could bound a state store. Jobs keep their state
in Parquet tables under `target` instead, and every write is idempotent.
"""
