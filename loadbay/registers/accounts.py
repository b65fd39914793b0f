"""Accounts across runs: the current CRM state and the history of which runs staged each row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.dates import day_literal, last_cutoff_passed, to_day
from loadbay.operators.aggregates import top_row_per_key
from loadbay.operators.joins import join_on
from loadbay.operators.ordering import merge_spans
from loadbay.operators.tables import project
from loadbay.plans.accounts import (
    ACCOUNT_DETAILS,
    BILLTO_KEY,
    current_sites,
    site_accounts,
)
from loadbay.plans.shipments import LOAD_TIME, eligible_shipments
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import StoredTable

_KEY = "warehouse_id"


class AccountRegister:
    """A copy of the CRM's accounts with one row per external key. Rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, f"{path}/accounts", keys=[_KEY])
        self.quarantine = StoredTable(spark, f"{path}/without_key", keys=["run_date"])

    def upsert(self, accounts: DataFrame, run_date: date) -> None:
        """Upsert a run's staged accounts, quarantining rows with a null key.

        The latest run's values take precedence, including nulls. If it staged several rows for a
        key, the greatest is kept so that the result does not depend on row order.
        """
        day = day_literal(run_date)
        self.quarantine.upsert(
            accounts.filter(F.isnull(_KEY)).withColumn("run_date", day)
        )
        valid_accounts = accounts.dropna(subset=_KEY)
        updates = project(
            valid_accounts,
            _KEY,
            *ACCOUNT_DETAILS,
            first_run=day,
            last_run=day,
            is_new=F.lit(1),
        )
        self.table.merge(updates, _get_latest_details)

    def read(self) -> DataFrame:
        """Return the accounts with the first and last run date on which each was staged."""
        return self.table.read()


def account_spans(sources: Sources, config: RunConfig, start_date: date) -> DataFrame:
    """Return the date spans when each account row was staged, from ``start_date`` to the run date.

    Past runs are not replayed. A shipment is included in every run from its load date until it
    leaves the lookback window, so the spans are the union of those intervals.
    """
    last_eligible_date = F.date_add(last_cutoff_passed(LOAD_TIME), config.lookback_days)
    intervals = project(
        eligible_shipments(sources, config.covering(start_date, config.run_date)),
        BILLTO_KEY,
        first_run=F.greatest(to_day(LOAD_TIME), day_literal(start_date)),
        last_run=F.least(last_eligible_date, day_literal(config.run_date)),
    )
    intervals = intervals.filter("first_run <= last_run").distinct()
    account_cols = [_KEY, *ACCOUNT_DETAILS]
    staged = join_on(
        intervals, site_accounts(current_sites(sources), config), BILLTO_KEY
    )
    per_day = staged.groupBy(*account_cols, "first_run").agg(
        F.max("last_run").alias("last_run")
    )
    spans = merge_spans(
        per_day, account_cols, "first_run", "last_run", lambda end: F.date_add(end, 1)
    )
    return spans.withColumn(
        "is_current", F.col("last_run") == day_literal(config.run_date)
    )


def _get_latest_details(versions: DataFrame) -> DataFrame:
    first_run = F.min("first_run").alias("first_run")
    latest = top_row_per_key(
        versions, [_KEY], ["last_run", "is_new", *ACCOUNT_DETAILS], first_run
    )
    return latest.select(_KEY, *ACCOUNT_DETAILS, "first_run", "last_run")
