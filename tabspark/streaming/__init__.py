"""Structured Streaming versions of the scoring, profiling, evaluation and ingest jobs."""
