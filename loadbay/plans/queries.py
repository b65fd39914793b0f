"""Entry points for running the staging load on a directory of source tables.

Queries that persist their result write it to ``target`` and return the stored data. By default,
``target`` is a new directory under the session's ``spark.checkpoint.dir``.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.functions.comparison import FOLDED
from loadbay.operators.tables import union_tables
from loadbay.plans import addresses, assets, channels, daily, orders, parties, tags
from loadbay.plans.deliverables import SHIPMENT_DELIVERABLES, store_deliverable
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.stored import StoredTable


def channel_products(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the products that each channel distributes, one row per distribution region."""
    table = StoredTable(
        spark, f"{target or new_scratch_path(spark, 'staging')}/channel_products"
    )
    return table.replace(
        channels.channel_products(Sources.from_folder(spark, data_dir), config)
    )


def channel_root_accounts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List the top-level distributors, which must be loaded into the CRM before their children."""
    return channels.channel_root_accounts(Sources.from_folder(spark, data_dir), config)


def channel_accounts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage root and child distributors as CRM accounts."""
    return _stage_deliverable("channel_accounts", spark, data_dir, config, target)


def channel_addresses(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage a ship-to and a mail-to address for every distributor."""
    return _stage_deliverable("channel_addresses", spark, data_dir, config, target)


def channel_contacts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage distributor personnel as CRM contacts."""
    return _stage_deliverable("channel_contacts", spark, data_dir, config, target)


def stage_accounts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the customers billed for recent equipment shipments as numbered accounts."""
    return _stage_deliverable("stage_accounts", spark, data_dir, config, target)


def billto_addresses(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Extract the billing addresses of recent equipment shipments."""
    return addresses.billto_addresses(Sources.from_folder(spark, data_dir), config)


def job_addresses(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Extract the installation addresses of recent equipment shipments."""
    return addresses.job_addresses(Sources.from_folder(spark, data_dir), config)


def job_addresses_folded(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Deduplicate installation addresses, ignoring case and trailing spaces."""
    return addresses.deduplicate_job_addresses(job_addresses(spark, data_dir, config))


def job_references_consistent(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Link recent shipments to job addresses using each format of the join key."""
    return addresses.job_references(Sources.from_folder(spark, data_dir), config)


def stage_addresses(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage billing and installation addresses in one numbered table."""
    return _stage_deliverable("stage_addresses", spark, data_dir, config, target)


def job_party_accounts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the owners and contractors of recent jobs as accounts, linked to their addresses."""
    target = target or new_scratch_path(spark, "staging")
    return parties.stage_job_parties(
        Sources.from_folder(spark, data_dir), config, target
    )


def order_extract(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Extract the order lines of recent equipment shipments with their parties."""
    return orders.extracted_orders(Sources.from_folder(spark, data_dir), config)


def order_enrich(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List all recent order variants with resolved foreign keys and both systems' header fields."""
    return orders.enriched_orders(Sources.from_folder(spark, data_dir), config)


def stage_orders(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the orders of recent equipment shipments, aggregating their variants."""
    return _stage_deliverable("stage_orders", spark, data_dir, config, target)


def order_collapse_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all order lines and legacy headers, ignoring case and trailing spaces."""
    return orders.collapse_case_insensitive(Sources.from_folder(spark, data_dir))


def stage_products(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the products on any recent shipment."""
    return _stage_deliverable("stage_products", spark, data_dir, config, target)


def history_line_tags(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Look up every order line's tags in the legacy order system."""
    sources = Sources.from_folder(spark, data_dir)
    return tags.tag_report(
        tags.history_tags(tags.order_lines(sources), sources, config)
    )


def live_line_tags(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Look up every order line's tags in the live order system."""
    sources = Sources.from_folder(spark, data_dir)
    return tags.tag_report(tags.live_tags(tags.order_lines(sources), sources, config))


def asset_extract(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Extract recent equipment shipments as asset rows, one per tag in the legacy system."""
    return assets.extracted_assets(Sources.from_folder(spark, data_dir), config)


def stage_assets(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage one asset per recent equipment shipment, with its foreign keys and preferred tag."""
    return _stage_deliverable("stage_assets", spark, data_dir, config, target)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage and publish all eight tables for a run date, and report their row and key counts."""
    target = target or new_scratch_path(spark, "staging")
    run = daily.run_daily(Sources.from_folder(spark, data_dir), config, target)
    return run.report().drop("attempt")


def daily_run_folded(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Run the daily load, ignoring case and trailing spaces in all string comparisons."""
    return daily_run(spark, data_dir, replace(config, comparison=FOLDED), target)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    stop_during: str = "stage_orders",
) -> DataFrame:
    """Simulate a failure on one table, resume, and report which attempt wrote each table."""
    target = target or new_scratch_path(spark, "staging")

    def inject_failure(name: str, _: DataFrame) -> None:
        if name == stop_during:
            raise InterruptedError(f"stopped during {name} to rehearse a restart")

    run_attempt = partial(daily.run_daily, keep_extract=True)
    with suppress(InterruptedError):
        run_attempt(
            Sources.from_folder(spark, data_dir), config, target, approve=inject_failure
        )
    run = run_attempt(Sources.from_folder(spark, data_dir), config, target, resume=True)
    return run.report().drop("run_date", "status")


def missed_runs_backfill(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    first: date = date(2024, 6, 11),
    last: date = date(2024, 6, 13),
) -> DataFrame:
    """Backfill a range of missed run dates, and report each table's row and key counts."""
    target = target or new_scratch_path(spark, "staging")
    runs = daily.backfill(
        Sources.from_folder(spark, data_dir), config, target, first, last
    )
    reports = union_tables(run.report() for run in runs)
    backfilled = reports.filter(reports["table_name"].isin(*SHIPMENT_DELIVERABLES))
    return backfilled.select("run_date", "table_name", "row_count", "key_count")


def _stage_deliverable(
    name: str, spark: SparkSession, data_dir: str, config: RunConfig, target: str | None
) -> DataFrame:
    target = target or new_scratch_path(spark, "staging")
    return store_deliverable(name, Sources.from_folder(spark, data_dir), config, target)
