"""Reconcile live order lines with the warehouse to report backlog that the daily load omits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.codes import first_match
from loadbay.functions.dates import day_literal
from loadbay.operators.joins import join_on, join_one_to_one, lookup
from loadbay.operators.tables import project
from loadbay.plans.headers import live_headers
from loadbay.plans.shipments import deduplicate_shipments
from loadbay.plans.tags import live_lines, order_lines
from loadbay.sources.catalog import Sources

_ORDER_LINE_KEYS = ("so_number", "so_line_number")
# Maps each count column to the fs_returned value it counts.
_RETURNED_FLAG_BY_COUNT_COLUMN = {"shipment_count": 0, "return_count": 1}


def compute_line_fulfilment(sources: Sources, config: RunConfig) -> DataFrame:
    """Compute shipment count, return count and status for each active line sold by the piece.

    The status is 'not_in_warehouse', 'unshipped', 'returned' (at least as many returns as
    shipments) or 'shipped'. For lines with no shipments, ``days_waiting`` runs from the order's
    earliest entry date to the run date. Join keys are compared as strings, so warehouse line '01'
    does not match line 1.
    """
    headers = live_headers(sources)
    lines = live_lines(sources, config).drop("tag").distinct()
    lines_with_order = join_on(
        lines, headers.select("header_id", "so_number").distinct(), "header_id"
    )
    live_line_keys = lines_with_order.select(*_ORDER_LINE_KEYS).dropna().distinct()

    movements = deduplicate_shipments(
        sources["shipments"], "fs_order_info_key", "fs_returned"
    )
    movement_counts = movements.groupBy(
        F.col("fs_order_info_key").alias("order_info_key")
    ).agg(
        *(
            F.count_if(F.col("fs_returned") == flag).alias(name)
            for name, flag in _RETURNED_FLAG_BY_COUNT_COLUMN.items()
        )
    )
    warehouse_counts = (
        join_one_to_one(order_lines(sources), movement_counts, "order_info_key", "left")
        .groupBy(*_ORDER_LINE_KEYS)
        .agg(
            F.count("*").alias("warehouse_lines"),
            *(F.sum(name).alias(name) for name in _RETURNED_FLAG_BY_COUNT_COLUMN),
        )
    )
    lines_with_counts = join_one_to_one(
        live_line_keys, warehouse_counts, _ORDER_LINE_KEYS, "left"
    ).fillna(0, list(_RETURNED_FLAG_BY_COUNT_COLUMN))

    entry_dates = headers.groupBy("so_number").agg(
        F.min("order_entry_date").alias("entry_date")
    )
    is_unshipped = F.col("shipment_count") == 0
    status_conditions = {
        "not_in_warehouse": F.isnull("warehouse_lines"),
        "unshipped": is_unshipped,
        "returned": F.col("return_count") >= F.col("shipment_count"),
    }
    return project(
        lookup(lines_with_counts, entry_dates, "so_number"),
        order_number=F.col("so_number").cast("long"),
        line_number=F.col("so_line_number").cast("int"),
        status=first_match(status_conditions, default="shipped"),
        **{name: name for name in (*_RETURNED_FLAG_BY_COUNT_COLUMN, "entry_date")},
        days_waiting=F.when(
            is_unshipped, F.datediff(day_literal(config.run_date), "entry_date")
        ),
    )
