"""Readers and writers: parquet tables, seed CSVs, JSON id feeds and cursor files."""
