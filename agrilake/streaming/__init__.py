"""Structured Streaming versions of the cleaning and running totals.

Sources are folders where Parquet files land; each query keeps its progress in a
checkpoint folder, so a stopped query resumes exactly where it left off (file sinks and
per-epoch snapshots make the output exactly-once).
"""
