"""Analytical views of the full shipment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.dates import day_literal
from loadbay.operators.joins import join_on, join_one_to_one, star_join
from loadbay.operators.tables import union_tables, project
from loadbay.plans.headers import history_headers, live_headers
from loadbay.plans.shipments import (
    DIMENSION_BY_FOREIGN_KEY,
    LOOKUP_KIND_BY_FOREIGN_KEY,
    SHIPMENT_KEY,
    get_dimension_attributes,
    code_strings,
    deduplicate_shipments,
    filter_shipped_equipment,
    order_numbers,
    sales_offices,
    sales_reps,
    ship_dates,
    with_load_day,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import StoredTable

_STAR_MEASURES = (
    "fs_serial_number",
    "fs_model",
    "fs_quantity",
    "fs_equipment",
    "fs_returned",
)


def build_shipment_star(sources: Sources) -> DataFrame:
    """Join deduplicated shipments to their nine dimensions, leaving source values unchanged."""
    dates = ship_dates(sources)
    lookup_tables = [code_strings(sources), sales_offices(sources), sales_reps(sources)]
    large_dimensions = [
        get_dimension_attributes(
            sources,
            "fs_order_info_key",
            "doi_sales_order_number",
            "doi_sales_order_line_number",
            "doi_end_use",
        ),
        get_dimension_attributes(
            sources,
            "fs_product_key",
            "dep_equipment_description",
            "dep_equipment_product_family",
        ),
        get_dimension_attributes(sources, "fs_job_key", "dj_owner_name", "dj_job_city"),
        get_dimension_attributes(
            sources,
            "fs_customer_billto_key",
            billto_customer_number="dcb_customer_number",
            billto_customer_name="dcb_customer_name",
        ),
        get_dimension_attributes(
            sources,
            "fs_customer_shipto_key",
            shipto_customer_name="dcb_customer_name",
            shipto_city="dcb_city",
        ),
    ]
    shipment_fact = with_load_day(sources["shipments"])
    shipment_fact = deduplicate_shipments(
        shipment_fact,
        "load_day",
        *_STAR_MEASURES,
        *DIMENSION_BY_FOREIGN_KEY,
        *LOOKUP_KIND_BY_FOREIGN_KEY
    )
    attribute_columns = [
        name
        for table in (*lookup_tables, *large_dimensions)
        for name in table.columns[1:]
    ]
    return star_join(shipment_fact, [*large_dimensions, dates, *lookup_tables]).select(
        SHIPMENT_KEY, "load_day", "ship_date", *_STAR_MEASURES, *attribute_columns
    )


def write_star(sources: Sources, path: str) -> DataFrame:
    """Overwrite the shipment star table, partitioned by load day, and return it."""
    return StoredTable(sources.spark, path, day_column="load_day").replace(
        build_shipment_star(sources)
    )


def filter_star_by_lookback(shipment_star: DataFrame, config: RunConfig) -> DataFrame:
    """Return rows loaded on or after the cutoff day. Partition pruning applies to stored tables."""
    return shipment_star.filter(F.col("load_day") >= day_literal(config.cutoff))


def join_shipments_to_orders(sources: Sources, *columns: str) -> DataFrame:
    """Add ``so_number`` to deduplicated equipment shipments, dropping those with no known order."""
    shipments = deduplicate_shipments(
        filter_shipped_equipment(sources["shipments"]), "fs_order_info_key", *columns
    )
    return join_on(shipments, order_numbers(sources).dropna(), "fs_order_info_key")


def compute_order_lead_times(sources: Sources) -> DataFrame:
    """Compute the days from each order's entry to its first and last equipment shipment.

    Uses the earliest entry date in the live system, falling back to the legacy system's earliest.
    """
    dated_shipments = star_join(
        join_shipments_to_orders(sources, "fs_shipdate_key"), [ship_dates(sources)]
    )
    shipment_summary = dated_shipments.groupBy("so_number").agg(
        F.count("*").alias("shipment_count"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
    )
    entry_dates = union_tables(
        [
            project(live_headers(sources), "so_number", live="order_entry_date"),
            project(history_headers(sources), "so_number", old="order_entry_date"),
        ]
    )
    entry_date = F.coalesce(F.min("live"), F.min("old")).alias("entry_date")
    return project(
        join_one_to_one(
            shipment_summary,
            entry_dates.groupBy("so_number").agg(entry_date),
            "so_number",
            "left",
        ),
        "so_number",
        "shipment_count",
        "entry_date",
        "first_ship_date",
        "last_ship_date",
        days_to_first=F.datediff("first_ship_date", "entry_date"),
        days_to_last=F.datediff("last_ship_date", "entry_date"),
    )
