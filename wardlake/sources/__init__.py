"""Readers and writers: Parquet tables, text CSV extracts, JSON lines."""
