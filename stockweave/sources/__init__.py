"""Data sources and sinks: CSV feeds, Parquet tables and scratch storage."""
