"""Incremental per-photo and hourly engagement counts from streams of likes and comments."""
