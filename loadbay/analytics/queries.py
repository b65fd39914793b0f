"""Entry points for running reports against a directory of source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadbay.analytics import channels, customers, fulfilment, shipments, sizing
from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.stored import StoredTable


def account_installed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize equipment purchases and returns per customer."""
    return customers.summarize_installed_base(Sources.from_folder(spark, data_dir))


def account_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's sites and versions into one master account record."""
    return customers.build_master_records(Sources.from_folder(spark, data_dir))


def stale_site_repoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover accounts that the load drops because shipments reference stale sites."""
    return customers.remap_stale_sites(Sources.from_folder(spark, data_dir))


def channel_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distributor's hierarchy root and depth, and flag broken parent references."""
    return channels.resolve_hierarchy_roots(
        Sources.from_folder(spark, data_dir)["channels"]
    )


def channel_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up channel, contact and shipment counts over each distributor's subtree."""
    return channels.roll_up_hierarchy(Sources.from_folder(spark, data_dir))


def channel_product_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Count the distributors that carry each product on each continent."""
    return channels.compute_product_coverage(
        Sources.from_folder(spark, data_dir), config
    )


def shipment_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full shipment history as a denormalized table partitioned by load day."""
    target = target or new_scratch_path(spark, "star")
    return shipments.write_star(Sources.from_folder(spark, data_dir), target)


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each order's entry to its first and last shipment."""
    return shipments.compute_order_lead_times(Sources.from_folder(spark, data_dir))


def order_line_fulfilment(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Reconcile live order lines with warehouse shipments to report the backlog."""
    return fulfilment.compute_line_fulfilment(
        Sources.from_folder(spark, data_dir), config
    )


def lookback_sizing(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    longest: int = 40,
) -> DataFrame:
    """Count the assets, orders and accounts that each lookback window would stage."""
    max_lookback_config = replace(config, lookback_days=longest)
    return sizing.compute_lookback_sizes(
        Sources.from_folder(spark, data_dir), max_lookback_config
    )


def approx_window_reach(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct counts for each recent run."""
    shipment_fact = Sources.from_folder(spark, data_dir)["shipments"]
    sketch_table = StoredTable(
        spark, target or new_scratch_path(spark, "sketches"), keys=["load_day"]
    )
    sketches = sketch_table.replace(sizing.build_daily_hll_sketches(shipment_fact))
    return sizing.estimate_rolling_distinct_counts(
        sketches, config.first_of(days), config.run_date, config.lookback_days
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from shipment to warehouse load for each source system."""
    return sizing.estimate_load_lag_quantiles(Sources.from_folder(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, job, product and placeholder keys that appear in at least 1% of shipments."""
    return sizing.find_frequent_keys(Sources.from_folder(spark, data_dir)["shipments"])
