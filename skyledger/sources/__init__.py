"""Readers and writers for raw source files, CSV, Parquet tables, databases and scratch storage."""
