"""Operational data quality reports on invalid, missing and stale data."""
