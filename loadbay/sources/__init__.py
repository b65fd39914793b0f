"""Readers and writers for source tables and results: Parquet, delimited files and JDBC."""
