"""Readers and writers: Parquet tables, validated CSV files, text sinks and
stream sources."""
