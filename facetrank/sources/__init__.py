"""Readers and writers for CSV exports, Parquet tables and the input data directory."""
