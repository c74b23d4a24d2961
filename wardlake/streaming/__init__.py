"""Incremental ingest from folders of arriving export files (Structured Streaming)."""
