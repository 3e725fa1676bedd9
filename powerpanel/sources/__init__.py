"""Readers for the raw inputs: parquet tables, CSV exports and landed files."""
