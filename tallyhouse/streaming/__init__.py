"""Structured Streaming jobs that incrementally update stored tables as files land.

Each job processes the files that have arrived since its last run with the same ``target`` and
returns its output table. Late data is never dropped, so there is no watermark: per-message and
per-order state is stored in Parquet tables rather than in executor memory.
"""
