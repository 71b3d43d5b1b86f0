"""Readers and writers: Parquet tables, text, CSV, JSON manifests, JDBC and JSON sinks."""
