"""Readers for JSON order directories and for the Parquet archive of historical feeds."""
