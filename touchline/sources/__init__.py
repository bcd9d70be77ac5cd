"""Readers for landed responses stored as Parquet tables or raw files."""
