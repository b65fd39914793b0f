"""Audit the row splits and value loss caused by aggregating an order's variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.text import double_quotes, to_text
from loadbay.operators.joins import left_join_many
from loadbay.operators.tables import union_tables, expand_rows, project
from loadbay.plans.headers import SHARED_FIELDS, history_headers, live_headers
from loadbay.plans.orders import (
    MAX_AGG_COLUMNS,
    GROUP_BY_COLUMNS,
    UNESCAPED_COLUMNS,
    build_linked_lines,
    order_batch,
    shipped_order_numbers,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize

_COLUMNS = [
    name for name in (*GROUP_BY_COLUMNS, *MAX_AGG_COLUMNS) if name != "so_number"
]


def find_collapse_conflicts(sources: Sources, config: RunConfig) -> DataFrame:
    """Find columns with conflicting values within an order, and report the effect of each.

    Group-by columns produce multiple rows ('splits'); aggregated columns keep only one value
    ('competes'). Values are compared exactly. Each column is checked independently, which avoids
    building the Cartesian product of an order's lines and headers.
    """
    sources = order_batch(sources, config)
    lines = build_linked_lines(sources, config).dropna(subset="so_number")
    line_values = _unpivot_columns(
        lines, [name for name in _COLUMNS if name in lines.columns]
    )
    distinct_values = union_tables(
        [line_values, _get_header_values(sources, config)]
    ).distinct()
    column_stats = distinct_values.groupBy("so_number", "column").agg(
        F.count("*").alias("with_null"),
        F.count("value").alias("without_null"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    column_name = F.get(F.lit(_COLUMNS), "column")
    is_group_key = column_name.isin(*GROUP_BY_COLUMNS)
    is_unescaped = column_name.isin(*UNESCAPED_COLUMNS)
    return project(
        column_stats,
        warehouse_id=double_quotes("so_number"),
        column_name=column_name,
        effect=F.when(is_group_key, "splits").otherwise("competes"),
        value_count=F.when(is_group_key, F.col("with_null")).otherwise(
            F.col("without_null")
        ),
        least_value=F.when(is_unescaped, F.col("least")).otherwise(
            double_quotes("least")
        ),
        greatest_value=F.when(is_unescaped, F.col("greatest")).otherwise(
            double_quotes("greatest")
        ),
    ).filter("value_count > 1")


def _get_header_values(sources: Sources, config: RunConfig) -> DataFrame:
    """Return live header values, falling back to historical values for any null or missing one."""
    shipped_orders = shipped_order_numbers(sources, config).dropna().distinct()
    live_values = _unpivot_columns(
        left_join_many(shipped_orders, live_headers(sources), "so_number"),
        SHARED_FIELDS,
    )
    live_values = materialize(live_values.distinct())
    missing_fields = live_values.filter("value IS NULL").drop("value")
    history_values = _unpivot_columns(history_headers(sources), SHARED_FIELDS)
    return union_tables(
        [
            live_values.dropna(subset="value"),
            left_join_many(missing_fields, history_values, missing_fields.columns),
        ]
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    row_specs = (
        {"column": F.lit(_COLUMNS.index(name)), "value": to_text(name)}
        for name in columns
    )
    return expand_rows(df, row_specs, keep=["so_number"])
