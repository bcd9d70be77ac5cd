"""Output storage: keyed Parquet tables, the SQL catalog and shared scratch space."""
