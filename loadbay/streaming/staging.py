"""Incremental updates of staged accounts, orders and assets, reusing the daily batch logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.text import QUOTE, double_quotes
from loadbay.operators.joins import join_on, star_join
from loadbay.operators.tables import (
    add_null_columns,
    union_tables,
    project,
    text_columns,
)
from loadbay.plans.accounts import (
    ACCOUNT_DETAILS,
    BILLTO_KEY,
    current_sites,
    site_accounts,
)
from loadbay.plans.addresses import JOB_KEY, current_jobs, job_key
from loadbay.plans.assets import extracted_assets
from loadbay.plans.orders import order_rows
from loadbay.plans.shipments import (
    LOAD_TIME,
    SHIPMENT_KEY,
    eligible_shipments,
    order_numbers,
    with_load_day,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredTable
from loadbay.streaming.job import LedgerJob

_QUOTED_KEY = "quoted_job_key"
_QUOTED_JOB_COLUMNS = (_QUOTED_KEY, "address", JOB_KEY, "so_number")
# Shipments that match on these columns contribute identical data to the staged orders.
_VARIANT_KEYS = (
    "so_number",
    "fs_order_info_key",
    "fs_sales_channel_office_key",
    "fs_sales_channel_personnel_key",
    BILLTO_KEY,
    JOB_KEY,
)


class _StagingJob(LedgerJob):
    """Base class for jobs that select the same shipments as a daily run with the same config."""

    def select(self, stream: DataFrame) -> DataFrame:
        stream_sources = self.sources.with_tables(shipments=stream)
        return with_load_day(eligible_shipments(stream_sources, self.config))


class AccountUpsert(_StagingJob):
    """Maintain the staged accounts with their shipment count and first and last load times."""

    keys = ("warehouse_id", *ACCOUNT_DETAILS)

    def select(self, stream: DataFrame) -> DataFrame:
        return (
            super()
            .select(stream)
            .select(SHIPMENT_KEY, "load_day", LOAD_TIME, BILLTO_KEY)
        )

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        sites = site_accounts(current_sites(self.sources), self.config)
        aggs = (
            F.min("first_load_time").alias("first_load_time"),
            F.max("last_load_time").alias("last_load_time"),
            F.sum("shipment_count").alias("shipment_count"),
        )
        time_cols = dict.fromkeys(["first_load_time", "last_load_time"], LOAD_TIME)
        shipments = project(new_rows, BILLTO_KEY, **time_cols, shipment_count=F.lit(1))
        changes = materialize(
            join_on(shipments.groupBy(BILLTO_KEY).agg(*aggs), sites, BILLTO_KEY)
        )
        account_cols = sites.drop(BILLTO_KEY).columns
        self.table.merge(
            changes, lambda df: df.groupBy(account_cols).agg(*aggs), **notes
        )


class AssetEnrich(_StagingJob):
    """Extract and append each shipment's asset rows when it first arrives."""

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        assets = extracted_assets(
            self.sources.with_tables(shipments=new_rows), self.config
        )
        self.table.append(assets, **notes)


class OrderRefresh(_StagingJob):
    """Maintain the staged orders for all shipments so far, recomputing only affected orders.

    A batch affects its own orders and any earlier ones whose job reference it resolves. A key
    without quotes resolves immediately to the order's own job, so only keys containing quotes can
    be unresolved: they match a different job whose key is identical after escaping.

    This does not scan the ledger. ``variants`` keeps one shipment per order and combination of
    foreign keys, and ``quoted_jobs`` keeps one per order and job whose key contains a quote.
    """

    keys = ("warehouse_id",)

    def __init__(self, sources: Sources, config: RunConfig, target: str) -> None:
        super().__init__(sources, config, target)
        self.variants = StoredTable(sources.spark, f"{target}/variants", _VARIANT_KEYS)
        self.quoted_jobs = StoredTable(
            sources.spark, f"{target}/quoted_jobs", _QUOTED_JOB_COLUMNS
        )

    def stored_tables(self) -> list[StoredTable]:
        return [*super().stored_tables(), self.variants, self.quoted_jobs]

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        new_rows = materialize(_deduplicate_by_variant(new_rows))
        jobs = project(
            current_jobs(self.sources, new_rows), JOB_KEY, **{_QUOTED_KEY: job_key()}
        )
        quoted_jobs = jobs.filter(F.col(_QUOTED_KEY).contains(QUOTE))
        new_rows = materialize(
            star_join(new_rows, [order_numbers(self.sources, new_rows), quoted_jobs])
        )
        quoted = new_rows.dropna(subset=_QUOTED_KEY).withColumn(
            "address", double_quotes(_QUOTED_KEY)
        )
        for table, rows in ((self.variants, new_rows), (self.quoted_jobs, quoted)):
            table.append(table.unseen(rows).dropDuplicates(table.keys))

        resolved_keys = project(quoted, **{_QUOTED_KEY: "address"})
        affected = union_tables(
            [new_rows, self.quoted_jobs.matching(resolved_keys, [_QUOTED_KEY])]
        )
        to_restage = materialize(self.variants.matching(affected, ["so_number"]))
        # With the order line key dropped, these shipments supply a job address but stage no order.
        addresses = self.quoted_jobs.matching(
            project(to_restage, address=_QUOTED_KEY), ["address"]
        )
        shipments = union_tables([to_restage, addresses.drop("fs_order_info_key")])
        orders = order_rows(self.sources.with_tables(shipments=shipments), self.config)
        self.table.upsert(orders, **notes)


def _deduplicate_by_variant(shipments: DataFrame) -> DataFrame:
    """Keep one shipment per combination of foreign keys, with its string columns set to null.

    Orders do not use those columns, and keeping them would force Spark to sort the whole batch.
    """
    string_cols = text_columns(shipments)
    variants = shipments.drop(*string_cols).dropDuplicates(list(_VARIANT_KEYS[1:]))
    return add_null_columns(variants, dict.fromkeys(string_cols, "string"))
