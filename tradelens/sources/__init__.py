"""Readers and writers: parquet tables, headed CSV, raw text lines, sinks."""
