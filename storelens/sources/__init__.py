"""Readers and writers: parquet tables, headered CSV exports, key=value text sinks."""
