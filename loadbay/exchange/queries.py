"""Export queries that run against a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.exchange.exports import (
    export_csv,
    export_documents,
    build_order_batches,
    build_order_documents,
)
from loadbay.exchange.waves import write_upload
from loadbay.plans.assets import asset_rows
from loadbay.plans.daily import run_daily
from loadbay.sources.catalog import Sources
from loadbay.sources.delimited import read_csv
from loadbay.sources.scratch import materialize, new_scratch_path


def asset_csv_export(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Export the staged assets as CSV files and read them back."""
    assets_df = asset_rows(Sources.from_folder(spark, data_dir), config)
    folder = export_csv(
        "stage_assets", assets_df, target or new_scratch_path(spark, "asset-export")
    )
    return read_csv(spark, folder, assets_df.schema)


def order_asset_documents(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Export each order's staged assets as one JSON document."""
    assets_df = materialize(asset_rows(Sources.from_folder(spark, data_dir), config))
    target = target or new_scratch_path(spark, "order-documents")
    return export_documents(build_order_documents(assets_df), assets_df, target)


def order_asset_batches(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    batch_size: int = 200,
) -> DataFrame:
    """Export each order's full asset rows as JSON batches that each fit in one CRM request."""
    assets_df = materialize(asset_rows(Sources.from_folder(spark, data_dir), config))
    target = target or new_scratch_path(spark, "order-batches")
    return export_documents(
        build_order_batches(assets_df, batch_size), assets_df, target
    )


def crm_upload_plan(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the run and assign each record to an upload wave or to quarantine."""
    target = target or new_scratch_path(spark, "staging")
    run = run_daily(Sources.from_folder(spark, data_dir), config, target)
    return write_upload(run.tables(), f"{run.folder}/waves")
