"""Audits of the shipment fact table and its foreign keys."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN_KEY, RunConfig
from loadbay.functions.codes import first_match, flag_equals
from loadbay.functions.dates import day_literal, days_between, start_of_day, to_day
from loadbay.functions.text import QUOTE
from loadbay.operators.joins import lookup, star_join
from loadbay.operators.tables import union_tables, expand_rows, project
from loadbay.plans.accounts import BILLTO_KEY
from loadbay.plans.addresses import JOB_KEY, job_key
from loadbay.plans.shipments import (
    DIMENSION_BY_FOREIGN_KEY,
    LOAD_TIME,
    LOOKUP_KIND_BY_FOREIGN_KEY,
    SHIPMENT_KEY,
    get_dimension_attributes,
    get_dimension,
    deduplicate_shipments,
    eligible_shipments,
    source_system,
)
from loadbay.sources.catalog import Sources

_ORDER_LINE_KEY = "fs_order_info_key"
_CURRENT_FLAG_BY_KEY = {
    BILLTO_KEY: "dcb_current_row",
    "fs_customer_shipto_key": "dcb_current_row",
    JOB_KEY: "dj_current_row",
}


def shipment_funnel(sources: Sources, config: RunConfig) -> DataFrame:
    """Count the rows staged as assets and orders, or dropped by each filter, per load day."""
    load_time = F.col(LOAD_TIME)
    is_after_window = F.lit(config.closed_window) & (
        to_day(load_time) > day_literal(config.run_date)
    )
    drop_reason = first_match(
        {
            "no_load_time": load_time.isNull(),
            "before_window": load_time <= start_of_day(config.cutoff),
            "after_window": is_after_window,
            "not_equipment": ~flag_equals("fs_equipment", 1),
            "returned": ~flag_equals("fs_returned", 0),
        }
    )
    classified_rows = project(
        sources["shipments"],
        SHIPMENT_KEY,
        load_day=to_day(load_time),
        dropped_by=drop_reason,
        **{_ORDER_LINE_KEY: F.when(drop_reason.isNull(), F.col(_ORDER_LINE_KEY))},
    )
    shipments = classified_rows.groupBy(classified_rows.columns).agg(
        F.count("*").alias("copies")
    )
    counts_by_line = shipments.groupBy("load_day", "dropped_by", _ORDER_LINE_KEY).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("shipment_count")
    )
    lines = get_dimension_attributes(
        sources, _ORDER_LINE_KEY, with_line=F.lit("asset_and_order")
    )
    outcome = F.coalesce("dropped_by", "with_line", F.lit("asset_only"))
    return (
        lookup(counts_by_line, lines, _ORDER_LINE_KEY)
        .groupBy("load_day", outcome.alias("outcome"))
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "shipment_count")))
    )


def audit_dimension_references(sources: Sources) -> DataFrame:
    """Check referential integrity of the fact table's nine foreign keys over the full history.

    Shipments are pre-aggregated by key, so dimensions join to distinct keys instead of fact rows.
    """
    foreign_keys = [*DIMENSION_BY_FOREIGN_KEY, *LOOKUP_KIND_BY_FOREIGN_KEY]
    shipments = deduplicate_shipments(sources["shipments"], *foreign_keys)
    fact_keys = shipments.select(
        F.posexplode(F.array(*foreign_keys)).alias("reference", "key")
    )
    fact_keys = fact_keys.groupBy("reference", "key").agg(
        F.count("*").alias("shipments")
    )
    dimension_keys = union_tables(
        project(
            get_dimension(sources, name),
            reference=F.lit(index),
            key=name,
            stale=_is_stale(name),
        )
        for index, name in enumerate(foreign_keys)
    )
    status = first_match(
        {
            "null_key": F.isnull("key"),
            "missing": F.isnull("stale"),
            "unknown": F.col("key") == UNKNOWN_KEY,
            "stale": F.col("stale"),
        },
        default="ok",
    )
    reference_name = F.get(F.lit(foreign_keys), "reference")
    return (
        lookup(fact_keys, dimension_keys, ["reference", "key"])
        .groupBy(reference_name.alias("reference_name"), status.alias("status"))
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.count("key").alias("key_count"),
        )
    )


def find_unresolved_references(sources: Sources, config: RunConfig) -> DataFrame:
    """List each eligible shipment's references that will not resolve in the CRM, with reasons."""

    def check_reference(
        foreign_key: str, value: Column | str, **extra_checks: Column
    ) -> Column:
        failure_conditions = {
            "stale_row": _is_stale(foreign_key),
            "null_value": F.isnull(value),
            **extra_checks,
        }
        return first_match(failure_conditions, default="ok")

    has_quote_mismatch = job_key().contains(QUOTE) & F.lit(
        not config.consistent_job_keys
    )
    checks_by_key = {
        _ORDER_LINE_KEY: {
            "order": check_reference(_ORDER_LINE_KEY, "doi_sales_order_number")
        },
        BILLTO_KEY: {
            "account": check_reference(BILLTO_KEY, "dcb_customer_number"),
            "billto_address": check_reference(BILLTO_KEY, "dcb_address_key"),
        },
        JOB_KEY: {
            "job_address": check_reference(
                JOB_KEY, job_key(), quote_in_key=has_quote_mismatch
            )
        },
    }
    checked_shipments = star_join(
        deduplicate_shipments(eligible_shipments(sources, config), *checks_by_key),
        (
            get_dimension_attributes(sources, foreign_key, **checks)
            for foreign_key, checks in checks_by_key.items()
        ),
    )
    row_specs = (
        {
            "link_name": F.lit(link_name),
            "dimension_key": foreign_key,
            "reason": F.coalesce(
                link_name, F.nvl2(foreign_key, F.lit("missing_row"), F.lit("null_key"))
            ),
        }
        for foreign_key, checks in checks_by_key.items()
        for link_name in checks
    )
    return expand_rows(checked_shipments, row_specs, keep=[SHIPMENT_KEY]).filter(
        "reason != 'ok'"
    )


def detect_load_volume_anomalies(
    shipments: DataFrame,
    start_date: date,
    end_date: date,
    low_factor: int = 3,
    high_factor: int = 2,
) -> DataFrame:
    """Compare each source system's daily shipment count with its median over the prior seven days.

    A day is 'low' if its count is below ``median / low_factor`` and 'high' if it is above
    ``median * high_factor``. Days with no loaded rows are included, since they matter most.
    """
    load_day = to_day(LOAD_TIME)
    is_in_range = load_day.between(
        day_literal(start_date - timedelta(days=7)), day_literal(end_date)
    )
    # Out-of-range rows only serve to list their source system; they deduplicate before the shuffle.
    dated_shipments = project(
        shipments,
        source_system=source_system(),
        day=F.when(is_in_range, load_day),
        key=F.when(is_in_range, F.col(SHIPMENT_KEY)),
    )
    daily_counts = dated_shipments.distinct().groupBy("source_system", "day").count()
    # The collected list is bounded at one entry per day in range, regardless of shipment volume.
    map_entries = F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "count")))
    counts_by_source = daily_counts.groupBy("source_system").agg(
        F.map_from_entries(map_entries).alias("counts")
    )

    def get_lagged_count(lag_days: int) -> Column:
        count = F.try_element_at("counts", F.date_sub("load_day", lag_days))
        return F.coalesce(count, F.lit(0))

    counts_with_baseline = project(
        counts_by_source.withColumn(
            "load_day", F.explode(days_between(start_date, end_date))
        ),
        "source_system",
        "load_day",
        shipment_count=get_lagged_count(0),
        usual_count=F.sort_array(F.array(*map(get_lagged_count, range(1, 8))))[3],
    )
    actual = F.col("shipment_count")
    baseline = F.col("usual_count")
    anomaly_conditions = {
        "low": actual * low_factor < baseline,
        "high": actual > baseline * high_factor,
    }
    return counts_with_baseline.withColumn(
        "status", first_match(anomaly_conditions, default="normal")
    )


def _is_stale(foreign_key: str) -> Column:
    """Check whether a dimension row is no longer current. False for unversioned dimensions."""
    flag_column = _CURRENT_FLAG_BY_KEY.get(foreign_key)
    return ~flag_equals(flag_column, 1) if flag_column else F.lit(False)
