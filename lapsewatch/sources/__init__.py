"""Readers and writers for Parquet tables, CSV extracts, reports and updatable tables."""
