"""Prefilter source tables to the rows referenced by a run's shipments.

A run stages days of data, while the sources hold years. The run's shipments are materialized first
so Spark has an accurate size estimate. Every other table is then prefiltered by their foreign keys
or order numbers before any aggregation or other join, so it is scanned once and not shuffled,
regardless of batch size. Sessions with broadcasts disabled fall back to a regular semi-join.

Prefiltering can retain false positives. These do not affect results, because downstream plans
still join on exact keys, as they would with the full sources.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from loadbay.config import RunConfig
from loadbay.functions.text import to_text
from loadbay.operators.joins import fits_broadcast, referenced_rows
from loadbay.operators.sifting import can_prefilter, split_candidates
from loadbay.plans.shipments import DIMENSION_BY_FOREIGN_KEY, recent_shipments
from loadbay.session import run_concurrently
from loadbay.sources.catalog import SHIPTO_SITES, Sources
from loadbay.sources.scratch import Store, in_scratch

_FOREIGN_KEY_BY_TABLE = {
    table: foreign_key for foreign_key, (table, _) in DIMENSION_BY_FOREIGN_KEY.items()
}
# The order number column in each order-system table.
_ORDER_NUMBER_COLUMN_BY_TABLE = {
    "live_headers": "soh_order_number",
    "history_headers": "soh_sales_order_number",
    "history_lines": "sol_sales_order_number",
}
# Maps each table that grows over time to the table whose keys are used to filter it.
_REFERRER_BY_TABLE = {
    **dict.fromkeys(_FOREIGN_KEY_BY_TABLE, "shipments"),
    **dict.fromkeys(_ORDER_NUMBER_COLUMN_BY_TABLE, "order_info"),
    "live_lines": "live_headers",
}


class BatchSources(Sources):
    """Sources that have already been filtered to a batch."""


def filter_to_batch(
    sources: Sources,
    config: RunConfig,
    table_names: Collection[str] = tuple(_REFERRER_BY_TABLE),
    store: Store = in_scratch,
) -> Sources:
    """Filter the fact table to the lookback window and the given tables to the rows it references.

    If every table, including the fact table, is small enough to broadcast, filtering costs more
    than it saves. The sources are then returned unchanged, unless a custom ``store`` is provided
    to persist the filtered tables.
    """
    if isinstance(sources, BatchSources):
        return sources
    sources.check(["shipments", "lookups", *table_names])
    if store is in_scratch and all(
        fits_broadcast(sources[name]) for name in ("shipments", *table_names)
    ):
        return sources
    tables = {
        "shipments": store("shipments", lambda: recent_shipments(sources, config))
    }

    def filter_referenced_tables(referrer: str) -> None:
        def filter_table(name: str) -> None:
            plan = partial(
                _filter_referenced_rows, sources, name, tables[referrer], config
            )
            tables[name] = store(name, plan)
            filter_referenced_tables(name)

        run_concurrently(
            sources.spark,
            filter_table,
            [name for name in table_names if _REFERRER_BY_TABLE[name] == referrer],
        )

    filter_referenced_tables("shipments")
    return BatchSources(sources.spark, lambda name: sources[name], tables)


def extend_batch(
    batch: Sources,
    sources: Sources,
    config: RunConfig,
    table_names: Collection[str],
    referrer_overrides: Mapping[str, DataFrame],
    store: Store = in_scratch,
) -> Sources:
    """Extend a batch with more tables from ``sources``, filtered to the rows it references.

    Args:
        referrer_overrides: Maps a table name to the DataFrame used to filter it, in place of the
            batch's own referencing table.
    """
    if not table_names:
        return batch

    def filter_table(name: str) -> DataFrame:
        referrer = referrer_overrides.get(name, batch[_REFERRER_BY_TABLE[name]])
        return store(
            name, partial(_filter_referenced_rows, sources, name, referrer, config)
        )

    pending_names = [
        name for name in table_names if _REFERRER_BY_TABLE[name] in table_names
    ]
    ready_names = [name for name in table_names if name not in pending_names]
    tables = {SHIPTO_SITES: batch[SHIPTO_SITES]}
    tables.update(
        zip(ready_names, run_concurrently(sources.spark, filter_table, ready_names))
    )
    extended_batch = BatchSources(sources.spark, lambda name: batch[name], tables)
    return extend_batch(
        extended_batch, sources, config, pending_names, referrer_overrides, store
    )


def as_one_batch(sources: Sources) -> Sources:
    """Mark the sources as a single batch for a full load, so plans skip making filtered copies."""
    return BatchSources(
        sources.spark, lambda name: sources[name], {SHIPTO_SITES: sources[SHIPTO_SITES]}
    )


def _filter_referenced_rows(
    sources: Sources, name: str, referrer: DataFrame, config: RunConfig
) -> DataFrame:
    def filter_by_key(df: DataFrame, join_key: str, referrer_key: str) -> DataFrame:
        if not can_prefilter(df):
            return referenced_rows(
                df, referrer, {join_key: referrer_key}, compare=config.comparison
            )
        candidates, _ = split_candidates(
            df, join_key, referrer.select(referrer_key).dropna(), config.comparison
        )
        return candidates

    if foreign_key := _FOREIGN_KEY_BY_TABLE.get(name):
        _, dimension_key = DIMENSION_BY_FOREIGN_KEY[foreign_key]
        return filter_by_key(sources[name], dimension_key, foreign_key)
    if name == "live_lines":
        return filter_by_key(
            sources[name], "sol_source_header_id", "soh_source_header_id"
        )
    keyed_df = sources[name].withColumn(
        "so_number", to_text(_ORDER_NUMBER_COLUMN_BY_TABLE[name])
    )
    return filter_by_key(keyed_df, "so_number", "doi_sales_order_number").drop(
        "so_number"
    )
