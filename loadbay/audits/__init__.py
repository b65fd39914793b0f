"""Data quality checks on source and staged tables, for issues the load does not report."""
