"""Readers and writers for raw files, CSV, Parquet tables and the shared folder."""
