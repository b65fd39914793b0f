"""Load sizing metrics: lookback window volumes, load lag and key skew."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.dates import (
    day_literal,
    days_between,
    last_cutoff_passed,
    minutes_since,
    week_start,
)
from loadbay.operators.joins import join_on, lookup
from loadbay.operators.tables import union_tables, project
from loadbay.plans.accounts import BILLTO_KEY, current_sites
from loadbay.plans.shipments import (
    DIMENSION_BY_FOREIGN_KEY,
    LOAD_TIME,
    SHIPMENT_KEY,
    deduplicate_shipments,
    eligible_shipments,
    filter_shipped_equipment,
    order_numbers,
    ship_dates,
    source_system,
    with_load_day,
)
from loadbay.sources.catalog import Sources

_DISTINCT_COUNT_COLUMNS = {
    "billto_sites": BILLTO_KEY,
    "order_lines": "fs_order_info_key",
    "serial_numbers": "fs_serial_number",
}
# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
_LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
# Pre-aggregate frequent-item sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def compute_lookback_sizes(sources: Sources, config: RunConfig) -> DataFrame:
    """Count the assets, orders and accounts staged by each lookback up to the configured one.

    A longer lookback includes everything in a shorter one, so each entity is counted once, at the
    minimum lookback that includes it. The result is a cumulative sum over this small set of counts.
    """
    required_lookback_days = F.datediff(
        day_literal(config.run_date), last_cutoff_passed(LOAD_TIME)
    )
    shipments = eligible_shipments(sources, config)
    shipments = shipments.withColumn(
        "days", F.greatest(required_lookback_days, F.lit(1))
    )

    def get_min_lookback(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.min("days").alias("days"))

    def get_dimension_min_lookback(dimension: DataFrame) -> DataFrame:
        foreign_key, entity_key = dimension.columns
        entity_lookbacks = join_on(
            get_min_lookback(shipments, foreign_key), dimension.dropna(), foreign_key
        )
        return get_min_lookback(entity_lookbacks, entity_key)

    lookbacks_by_metric = {
        "asset_count": get_min_lookback(shipments, SHIPMENT_KEY),
        "order_count": get_dimension_min_lookback(order_numbers(sources)),
        "account_count": get_dimension_min_lookback(
            current_sites(sources).select(BILLTO_KEY, "dcb_customer_number")
        ),
    }
    incremental_counts = [
        df.groupBy("days").agg(F.count("*").alias(name))
        for name, df in lookbacks_by_metric.items()
    ]
    zero_counts = project(
        sources.spark.range(1),
        days=F.lit(1),
        **dict.fromkeys(lookbacks_by_metric, F.lit(0)),
    )
    applicable_lookbacks = F.explode(
        F.sequence("days", F.lit(config.lookback_days), F.lit(1))
    )
    return (
        union_tables([zero_counts, *incremental_counts])
        .withColumn("lookback_days", applicable_lookbacks)
        .groupBy("lookback_days")
        .agg(*(F.sum(name).alias(name) for name in lookbacks_by_metric))
    )


def build_daily_hll_sketches(shipments: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of bill-to sites, order lines and serial numbers per load day."""

    def build_sketch(column_name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column_name), F.xxhash64(column_name)), _HLL_LG_CONFIG_K
        )

    dated_shipments = with_load_day(
        filter_shipped_equipment(shipments).dropna(subset=LOAD_TIME)
    )
    sketches = [
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return dated_shipments.groupBy("load_day").agg(*sketches)


def estimate_rolling_distinct_counts(
    sketches: DataFrame, start_date: date, end_date: date, window_days: int
) -> DataFrame:
    """Estimate distinct counts over the rolling window that ends on each run date."""
    offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1), F.lit(1)))
    estimates = (
        sketches.withColumn("offset", offset)
        .withColumn("run_date", F.date_add("load_day", "offset"))
        .filter(
            F.col("run_date").between(day_literal(start_date), day_literal(end_date))
        )
        .groupBy("run_date")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            )
        )
    )
    run_dates = project(
        sketches.sparkSession.range(1),
        run_date=F.explode(days_between(start_date, end_date)),
    )
    run_dates = run_dates.withColumn(
        "first_day", F.date_sub("run_date", window_days - 1)
    )
    return lookup(run_dates, estimates, "run_date").fillna(0)


def estimate_load_lag_quantiles(
    sources: Sources, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate load lag quantiles per source system and week.

    Lag is measured in minutes from the start of the ship date to the load time.
    """
    shipments = sources["shipments"].dropna(subset=LOAD_TIME)
    shipments = deduplicate_shipments(
        shipments, "fs_shipdate_key", "fs_fact_source", LOAD_TIME
    )
    lags = project(
        join_on(shipments, ship_dates(sources).dropna(), "fs_shipdate_key"),
        source_system=source_system(),
        load_week=week_start(LOAD_TIME),
        lag=minutes_since("ship_date", LOAD_TIME),
    )
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return lags.groupBy("source_system", "load_week").agg(
        F.count("*").alias("shipment_count"),
        F.min("lag").alias("min_lag"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max("lag").alias("max_lag"),
    )


def find_frequent_keys(
    shipments: DataFrame,
    columns: Sequence[str] = tuple(DIMENSION_BY_FOREIGN_KEY),
    min_support: float = 0.01,
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of rows (heavy hitters).

    Values below half of ``min_support`` are never returned. A single scan builds fixed-size
    frequent-item sketches without shuffling keys. A sketch with n counters has a maximum error of
    3.5 / n of the row count. It is sized for an error of ``min_support / 8``, so the reporting
    threshold of ``0.75 * min_support`` lies safely between the two bounds.
    """
    num_counters = math.ceil(8 * 3.5 / min_support)
    top_k = math.ceil(2 / min_support)
    key_values = shipments.select(
        F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"),
        F.posexplode(F.array(*columns)).alias("column", "value"),
    )
    partial_sketches = key_values.groupBy("column", "merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    candidates = merged_sketches.select("column", "rows", top_items).dropna(
        subset="item"
    )
    return project(
        candidates.filter(F.col("count") >= F.col("rows") * 0.75 * min_support),
        column_name=F.get(F.lit(list(columns)), "column"),
        key_value="item",
        estimated_rows="count",
    )
