"""Standalone examples of the pipeline's building blocks, each run on full source tables.

Use these as a starting point for new plans. The constant above each example holds the equivalent
DuckDB SQL. Where a single built-in Spark function is enough, the example calls it directly.
"""
