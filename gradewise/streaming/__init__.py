"""Structured Streaming versions of the ingest and rank-table jobs."""
