"""Readers and writers: Parquet tables, headed CSV exports, file listings."""
