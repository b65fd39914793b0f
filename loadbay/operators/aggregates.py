"""Deduplication and grouping operators. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.comparison import EXACT, Comparison
from loadbay.functions.text import join_sorted
from loadbay.operators.joins import lookup


def group_rows(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    compare: Comparison = EXACT,
) -> DataFrame:
    """Return one row per distinct combination of ``keys``, treating nulls as equal.

    When several key variants compare as equal, the smallest one represents the group, so the
    result does not depend on input order.
    """
    if compare is EXACT:
        return (
            rows.groupBy(*keys).agg(*aggregates)
            if aggregates
            else rows.select(*keys).distinct()
        )
    key_exprs = {f"_folded_{name}": compare.key_sql(rows, name) for name in keys}
    normalized = rows.selectExpr(*key_exprs.values(), "*").toDF(
        *key_exprs, *rows.columns
    )
    groups = normalized.groupBy(*key_exprs).agg(
        F.min(F.struct(*keys)).alias("_keys"), *aggregates
    )
    return groups.select("_keys.*", *groups.columns[len(key_exprs) + 1 :])


def distinct_rows(rows: DataFrame, compare: Comparison = EXACT) -> DataFrame:
    """Deduplicate rows using the given comparison."""
    return (
        rows.distinct()
        if compare is EXACT
        else group_rows(rows, rows.columns, compare=compare)
    )


def max_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    compare: Comparison = EXACT,
) -> DataFrame:
    """Group by ``keys`` and return the maximum string value of each of ``columns``.

    Each maximum is computed independently, so an output row can mix values from different rows.
    """
    max_exprs = [compare.max(name).alias(name) for name in columns]
    return group_rows(rows, keys, *max_exprs, compare=compare)


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's highest-sorting row. Nulls sort lowest.

    Uses an aggregate instead of a ranking window so that a hot key is reduced before the shuffle.
    """
    groups = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *aggregates
    )
    return groups.select(*keys, "_greatest.*", *groups.columns[len(keys) + 1 :])


def attach_list(
    rows: DataFrame,
    children: DataFrame,
    key: str,
    value: str,
    separator: str = ";",
    compare: Comparison = EXACT,
) -> DataFrame:
    """Add ``value`` as a sorted, delimited list of each key's distinct child values (null if none).

    Intended for values from a catalog, whose cardinality bounds the list size.
    """
    if compare is not EXACT:
        children = group_rows(children, [key, value], compare=compare)
    lists = children.groupBy(key).agg(
        join_sorted(F.collect_set(value), separator).alias(value)
    )
    return lookup(rows, lists, key)
