"""Row filters. Predicates use bare columns to allow pushdown to Parquet and JDBC sources."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.comparison import EXACT, Comparison
from loadbay.functions.dates import start_of_day
from loadbay.operators.tables import update_where


def filter_flags(rows: DataFrame, **flags: int) -> DataFrame:
    """Return the rows whose flags equal the given values. Null flags never match."""
    for name, value in flags.items():
        rows = rows.filter(F.col(name) == value)
    return rows


def filter_current_rows(rows: DataFrame, flag_column: str) -> DataFrame:
    """Return the current records of a versioned table."""
    return filter_flags(rows, **{flag_column: 1})


def filter_lookback(
    rows: DataFrame, time_column: str, cutoff: date, end_date: date | None = None
) -> DataFrame:
    """Return the rows strictly after the start of ``cutoff``, through ``end_date`` if given."""
    rows = rows.filter(F.col(time_column) > start_of_day(cutoff))
    if end_date is None:
        return rows
    return rows.filter(F.col(time_column) < start_of_day(end_date + timedelta(days=1)))


def split_hierarchy(
    rows: DataFrame, id_column: str, parent_column: str, compare: Comparison = EXACT
) -> DataFrame:
    """Return an adjacency list's roots and children, replacing each root's self-reference with ''.

    Rows with a null ID or a null parent are neither roots nor children and are dropped.
    """
    is_root = compare.key(parent_column) == compare.key(id_column)
    valid_rows = rows.dropna(subset=[id_column, parent_column])
    return update_where(valid_rows, is_root, **{parent_column: F.lit("")})
