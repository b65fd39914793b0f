"""Entry points for running audits against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.audits import orders, shipments, sources, staged
from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.plans.accounts import account_rows
from loadbay.plans.deliverables import (
    DELIVERABLES,
    ColumnWidthError,
    plan_deliverables,
    plan_keys,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import new_scratch_path


def shipment_funnel(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Count the shipment rows that are staged and those dropped by each filter."""
    return shipments.shipment_funnel(Sources.from_folder(spark, data_dir), config)


def dimension_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the fact table's nine foreign keys over the full history."""
    return shipments.audit_dimension_references(Sources.from_folder(spark, data_dir))


def unresolved_references(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List staged shipments with unresolved order, account or address references, with reasons."""
    return shipments.find_unresolved_references(
        Sources.from_folder(spark, data_dir), config
    )


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN, days: int = 30
) -> DataFrame:
    """Flag recent days on which a source system's load volume was unusually low or high."""
    shipment_fact = Sources.from_folder(spark, data_dir)["shipments"]
    return shipments.detect_load_volume_anomalies(
        shipment_fact, config.first_of(days), config.run_date
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the warehouse's text columns for nulls, blanks, placeholders, padding and quotes."""
    return sources.profile_text_columns(Sources.from_folder(spark, data_dir))


def version_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versioned records with zero or multiple current rows."""
    return sources.audit_version_flags(Sources.from_folder(spark, data_dir))


def header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders exist in each order system and where their headers differ."""
    return sources.reconcile_headers(Sources.from_folder(spark, data_dir))


def job_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct job addresses that map to the same external key."""
    return sources.find_job_key_collisions(
        Sources.from_folder(spark, data_dir)["job_sites"]
    )


def order_collapse_conflicts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Report attributes that split an order into multiple rows or lose values in aggregation."""
    return orders.find_collapse_conflicts(Sources.from_folder(spark, data_dir), config)


def external_key_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find null, empty and duplicate external keys in the eight deliverables."""
    return staged.find_invalid_external_keys(
        plan_keys(Sources.from_folder(spark, data_dir), config)
    )


def folded_key_collisions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find external keys that would collide in a CRM that ignores case and trailing spaces."""
    return staged.find_normalized_key_collisions(
        plan_keys(Sources.from_folder(spark, data_dir), config)
    )


def unchecked_link_audit(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find orphaned references between deliverables that the load does not validate."""
    return staged.find_orphaned_references(
        plan_deliverables(Sources.from_folder(spark, data_dir), config)
    )


def column_width_check(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Find staged keys exceeding their CRM column width; with ``strict_widths``, raise on any."""
    width_limited_tables = [
        name for name, deliverable in DELIVERABLES.items() if deliverable.widths
    ]
    tables = plan_deliverables(
        Sources.from_folder(spark, data_dir), config, width_limited_tables
    )
    violations = staged.find_width_violations(tables)
    if config.strict_widths and (violation := violations.first()):
        column = f"{violation.table_name}.{violation.column_name}"
        raise ColumnWidthError(
            f"a value of {column} exceeds {violation.max_length} characters"
        )
    return violations


def account_validation(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Split staged accounts into a load-ready table and a quarantine table with failure reasons."""
    accounts = account_rows(Sources.from_folder(spark, data_dir), config)
    return staged.split_accounts(
        accounts, target or new_scratch_path(spark, "accounts")
    )
