"""Filters and dimension lookups for the shipment fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import LIVE_SYSTEM, UNKNOWN, RunConfig
from loadbay.functions.comparison import EXACT, Comparison
from loadbay.functions.dates import parse_short_date, to_day
from loadbay.operators.aggregates import distinct_rows
from loadbay.operators.filters import filter_flags, filter_lookback
from loadbay.operators.joins import join_one_to_one
from loadbay.operators.tables import project
from loadbay.sources.catalog import SHIPTO_SITES, Sources

SHIPMENT_KEY = "fs_shipments_key"
LOAD_TIME = "fs_etl_load_date"

# Foreign key -> (table, key column) for the dimensions that grow with the fact table.
DIMENSION_BY_FOREIGN_KEY = {
    "fs_order_info_key": ("order_info", "doi_order_info_key"),
    "fs_customer_billto_key": ("customer_sites", "dcb_site_key"),
    "fs_customer_shipto_key": (SHIPTO_SITES, "dcb_site_key"),
    "fs_job_key": ("job_sites", "dj_job_key"),
    "fs_product_key": ("equipment", "dep_equipment_product_key"),
}
# Foreign key -> lookup kind for the dimensions stored in the shared lookups table.
LOOKUP_KIND_BY_FOREIGN_KEY = {
    "fs_code_string_key": "code_string",
    "fs_shipdate_key": "date",
    "fs_sales_channel_office_key": "office",
    "fs_sales_channel_personnel_key": "rep",
}


def recent_shipments(sources: Sources, config: RunConfig) -> DataFrame:
    """Return shipments loaded within the run's lookback window, including spares and returns."""
    end_date = config.run_date if config.closed_window else None
    shipments = sources.shipments_of_days(config.cutoff, end_date)
    return filter_lookback(shipments, LOAD_TIME, config.cutoff, end_date)


def filter_shipped_equipment(shipments: DataFrame) -> DataFrame:
    """Filter to equipment shipments, excluding spares and returns."""
    return filter_flags(shipments, fs_equipment=1, fs_returned=0)


def filter_equipment_movements(shipments: DataFrame) -> DataFrame:
    """Filter to equipment rows flagged as either shipped or returned."""
    return filter_flags(shipments, fs_equipment=1).filter("fs_returned IN (0, 1)")


def eligible_shipments(sources: Sources, config: RunConfig) -> DataFrame:
    """Return the shipments used to stage the run's accounts, addresses, orders and assets."""
    return filter_shipped_equipment(recent_shipments(sources, config))


def unit_movements(shipments: DataFrame) -> DataFrame:
    """Filter to equipment shipments and returns with a valid serial number and a load time."""
    has_serial_number = ~F.col("fs_serial_number").isin("", UNKNOWN)
    return filter_equipment_movements(shipments).filter(
        has_serial_number & F.isnotnull(LOAD_TIME)
    )


def deduplicate_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` once per shipment. Rows sharing a key are exact duplicates."""
    return shipments.select(SHIPMENT_KEY, *columns).distinct()


def with_load_day(shipments: DataFrame) -> DataFrame:
    """Add ``load_day``, the date the row was loaded into the warehouse."""
    return shipments.withColumn("load_day", to_day(LOAD_TIME))


def source_system(source_col: str = "fs_fact_source") -> Column:
    """Return the source order system, defaulting to the live system, which often leaves it null."""
    return F.coalesce(source_col, F.lit(LIVE_SYSTEM))


def total_quantity() -> Column:
    """Sum the shipped quantity, treating nulls as 0."""
    return F.coalesce(F.sum("fs_quantity"), F.lit(0))


def get_dimension(
    sources: Sources,
    reference: str,
    used_by: DataFrame | None = None,
    compare: Comparison = EXACT,
) -> DataFrame:
    """Return the dimension for a foreign key, with its key column first and named ``reference``.

    Args:
        used_by: Keep only the dimension rows referenced by these shipments.
    """
    if reference in LOOKUP_KIND_BY_FOREIGN_KEY:
        dim = get_lookup_dimension(
            sources, LOOKUP_KIND_BY_FOREIGN_KEY[reference], compare
        )
        key = "lk_key"
    else:
        dim = sources[DIMENSION_BY_FOREIGN_KEY[reference][0]]
        key = DIMENSION_BY_FOREIGN_KEY[reference][1]
    dim = dim.withColumnRenamed(key, reference)
    if used_by is None:
        return dim
    return join_one_to_one(
        dim, used_by.select(reference).distinct(), reference, "left_semi"
    )


def get_dimension_attributes(
    sources: Sources,
    reference: str,
    *columns: str,
    used_by: DataFrame | None = None,
    compare: Comparison = EXACT,
    **derived: Column | str,
) -> DataFrame:
    """Select the key and requested columns from ``get_dimension`` for use in ``star_join``."""
    return project(
        get_dimension(sources, reference, used_by, compare),
        reference,
        *columns,
        **derived,
    )


def get_lookup_dimension(
    sources: Sources, kind: str, compare: Comparison = EXACT
) -> DataFrame:
    """Return the small dimension of the given ``kind`` from the shared lookups table."""
    dim = sources["lookups"].filter(compare.is_in("lk_kind", [kind]))
    return dim if compare is EXACT else distinct_rows(dim, compare)


def ship_dates(sources: Sources, compare: Comparison = EXACT) -> DataFrame:
    """Return ``ship_date`` by date key, or null where the value cannot be parsed as a date."""
    ship_date = parse_short_date(compare.key("lk_value"))
    return get_dimension_attributes(
        sources, "fs_shipdate_key", compare=compare, ship_date=ship_date
    )


def code_strings(sources: Sources, compare: Comparison = EXACT) -> DataFrame:
    """Return ``code_string``, a unit's configuration code, by code string key."""
    return get_dimension_attributes(
        sources, "fs_code_string_key", compare=compare, code_string="lk_value"
    )


def sales_offices(sources: Sources, compare: Comparison = EXACT) -> DataFrame:
    """Return ``sales_office_number`` by office key."""
    reference = "fs_sales_channel_office_key"
    return get_dimension_attributes(
        sources, reference, compare=compare, sales_office_number="lk_value"
    )


def sales_reps(sources: Sources, compare: Comparison = EXACT) -> DataFrame:
    """Return ``sales_rep_number`` by personnel key."""
    reference = "fs_sales_channel_personnel_key"
    return get_dimension_attributes(
        sources, reference, compare=compare, sales_rep_number="lk_person_id"
    )


def order_numbers(sources: Sources, used_by: DataFrame | None = None) -> DataFrame:
    """Return ``so_number``, the sales order number, by order line key."""
    number_col = "doi_sales_order_number"
    return get_dimension_attributes(
        sources, "fs_order_info_key", used_by=used_by, so_number=number_col
    )
