"""Data quality audits for the dimension tables and the two order systems."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN
from loadbay.functions.codes import first_match, flag_equals
from loadbay.functions.text import QUOTE
from loadbay.operators.joins import join_on
from loadbay.operators.profile import profile_columns, rows_where
from loadbay.operators.tables import union_tables, project, text_columns
from loadbay.plans.addresses import JOB_ADDRESS_PARTS, job_key
from loadbay.plans.headers import SHARED_FIELDS, history_headers, live_headers
from loadbay.sources.catalog import Sources

PROFILED_TABLES = ("shipments", "order_info", "customer_sites", "job_sites")

# Maps each versioned table to its current-version flag and business key columns.
_VERSIONED_TABLES = {
    "customer_sites": ("dcb_current_row", {"record_id": "dcb_address_key"}),
    "live_headers": ("soh_active_record", {"record_id": "soh_order_number"}),
    "live_lines": (
        "sol_active_record",
        {"record_id": "sol_source_header_id", "line_number": "sol_line_number"},
    ),
}


def profile_text_columns(
    sources: Sources, table_names: Iterable[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile each string column for nulls, blanks, placeholders, padding, quotes and length."""
    value = F.col("value")
    tables = {
        name: sources[name].select(text_columns(sources[name])) for name in table_names
    }
    profile = profile_columns(
        tables,
        blank_count=rows_where(F.trim(value) == ""),
        unknown_count=rows_where(value == UNKNOWN),
        padded_count=rows_where(F.trim(value) != value),
        quote_count=rows_where(value.contains(QUOTE)),
        max_length=F.max(F.length(value)),
    )
    return profile.select(
        *(name for name in profile.columns if name != "max_length"), "max_length"
    )


def audit_version_flags(sources: Sources) -> DataFrame:
    """Find records with no current version (dropped by the load) or more than one."""

    def count_versions(
        name: str, flag_column: str, key_columns: dict[str, str]
    ) -> DataFrame:
        # Sites have a unique key, but the order system's tables contain exact duplicates.
        df = sources[name] if name == "customer_sites" else sources[name].distinct()
        versions = project(df, **key_columns, is_current=flag_equals(flag_column, 1))
        grouped = versions.dropna().groupBy(
            F.lit(name).alias("table_name"), *key_columns
        )
        return grouped.agg(
            F.count("*").alias("version_count"),
            F.count_if("is_current").alias("current_count"),
        )

    version_counts = union_tables(
        count_versions(name, *spec) for name, spec in _VERSIONED_TABLES.items()
    )
    return project(
        version_counts.filter("current_count != 1"),
        "table_name",
        "record_id",
        "line_number",
        "version_count",
        "current_count",
        problem=F.when(F.col("current_count") == 0, "none_current").otherwise(
            "several_current"
        ),
    )


def reconcile_headers(sources: Sources) -> DataFrame:
    """Report which systems contain each order and which header fields conflict.

    A live value differs from a legacy value if and only if both systems have a non-null value and
    not all values are equal. Comparing min and max detects this without a pairwise join of versions.
    """
    headers = union_tables(
        project(df, "so_number", *SHARED_FIELDS, is_live=F.lit(is_live))
        for df, is_live in (
            (live_headers(sources), True),
            (history_headers(sources), False),
        )
    )
    is_live = F.col("is_live")

    def has_conflict(field: str) -> Column:
        has_value = F.isnotnull(field)
        in_both = F.bool_or(has_value & is_live) & F.bool_or(has_value & ~is_live)
        return in_both & (F.min(field) != F.max(field))

    presence_conditions = {
        "live_only": F.bool_and(is_live),
        "history_only": F.bool_and(~is_live),
    }
    return (
        headers.dropna(subset="so_number")
        .groupBy("so_number")
        .agg(
            first_match(presence_conditions, default="both").alias("presence"),
            F.count_if(is_live).alias("live_rows"),
            F.count_if(~is_live).alias("history_rows"),
            has_conflict("customer_po").alias("customer_po_conflict"),
            has_conflict("rep_po").alias("rep_po_conflict"),
            has_conflict("job_number").alias("job_number_conflict"),
            has_conflict("order_entry_date").alias("entry_date_conflict"),
        )
    )


def find_job_key_collisions(job_sites: DataFrame) -> DataFrame:
    """Find job sites whose key collides with the key of a different address."""
    # Addresses that share a key can differ only in their part boundaries, so compare part lengths.
    part_lengths = F.array(
        *(F.length(F.trim(part)) for part in JOB_ADDRESS_PARTS.values())
    )
    jobs = project(
        job_sites, "dj_job_key", job_key=job_key(), address=part_lengths
    ).dropna()
    addresses = jobs.groupBy("job_key", "address").agg(
        F.count("*").alias("same_address_rows")
    )
    address_counts = addresses.groupBy("job_key").agg(
        F.count("*").alias("address_count")
    )
    collisions = join_on(
        addresses, address_counts.filter("address_count > 1"), "job_key"
    )
    return join_on(jobs, collisions, ["job_key", "address"]).select(
        "dj_job_key", "job_key", "address_count", "same_address_rows"
    )
