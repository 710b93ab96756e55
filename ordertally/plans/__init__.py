"""Predefined reports and job replays over the Parquet archive.

Each plan is a function taking ``(spark, data_dir)``. Its accompanying constant is a DuckDB
reference query, independent of the Spark implementation, that defines the expected result (or the
exact values, for approximate plans). The tests validate each plan against its reference query.
"""
