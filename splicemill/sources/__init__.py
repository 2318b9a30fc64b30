"""Readers that parse annotation, junction and sample sheet files into typed DataFrames.

A path ending in ``.parquet`` is read as a landing table that already contains the same lines or
rows. Any other path is read as plain or gzip text.
"""
