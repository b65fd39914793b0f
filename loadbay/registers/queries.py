"""Entry points that incrementally load the registers from a directory of source tables."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.functions.dates import start_of_day
from loadbay.plans.accounts import account_rows
from loadbay.plans.addresses import address_rows
from loadbay.plans.daily import backfill
from loadbay.plans.shipments import LOAD_TIME
from loadbay.registers.accounts import AccountRegister, account_spans
from loadbay.registers.addresses import AddressRegister
from loadbay.registers.assets import AssetRegister
from loadbay.registers.changes import store_order_changes, store_run_changes
from loadbay.registers.ship_days import ShipDaySummary
from loadbay.session import run_concurrently
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize, new_scratch_path
from loadbay.sources.stored import StoredTable

_WEEKLY_LOADS = (date(2024, 6, 16), date(2024, 6, 23), date(2024, 6, 30))


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    run_dates: Sequence[date] = _WEEKLY_LOADS,
) -> DataFrame:
    """Upsert each run's accounts into a stored copy of the CRM accounts, by external key."""
    register = AccountRegister(
        spark, target or new_scratch_path(spark, "account-register")
    )
    for accounts_df, run_date in _iter_staged_loads(
        account_rows, spark, data_dir, config, run_dates
    ):
        register.upsert(accounts_df, run_date)
    return register.read()


def address_register_append(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    run_dates: Sequence[date] = _WEEKLY_LOADS,
) -> DataFrame:
    """Assign stable surrogate IDs to the address keys from each run."""
    register = AddressRegister(
        spark, target or new_scratch_path(spark, "address-register")
    )
    for addresses_df, run_date in _iter_staged_loads(
        address_rows, spark, data_dir, config, run_dates
    ):
        register.append(addresses_df, run_date)
    return register.read()


def asset_register_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_starts: Sequence[date] = (date(2024, 6, 10), date(2024, 6, 20)),
) -> DataFrame:
    """Build the register of installed units by merging the shipment history in batches."""
    shipments_df = Sources.from_folder(spark, data_dir)["shipments"]
    register = AssetRegister(spark, target or new_scratch_path(spark, "asset-register"))
    for start, end in pairwise([None, *sorted(batch_starts), None]):
        register.merge(_filter_loaded_between(shipments_df, start, end))
    return register.read()


def order_changes(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Compare the staged orders with the previous day's, and store those that need uploading."""
    target = target or new_scratch_path(spark, "order-changes")
    return store_order_changes(Sources.from_folder(spark, data_dir), config, target)


def staging_changes(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
) -> DataFrame:
    """Stage the run date and the previous day, then detect changes in each shipment table."""
    sources = Sources.from_folder(spark, data_dir)
    target = target or new_scratch_path(spark, "staging")
    previous_run, current_run = backfill(
        sources, config, target, config.first_of(2), config.run_date
    )
    return store_run_changes(previous_run, current_run)


def account_load_archive(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Archive recent daily account loads as the run date ranges in which each row was staged."""
    spans_df = account_spans(
        Sources.from_folder(spark, data_dir), config, config.first_of(days)
    )
    return StoredTable(
        spark, target or new_scratch_path(spark, "account-archive")
    ).replace(spans_df)


def ship_day_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    target: str | None = None,
    first_built: date = date(2024, 6, 25),
) -> DataFrame:
    """Refresh the ship date summary, initializing it as of ``first_built`` if it does not exist."""
    sources = Sources.from_folder(spark, data_dir)
    summary = ShipDaySummary(spark, target or new_scratch_path(spark, "ship-days"))
    if not summary.table.version:
        if first_built <= config.cutoff:
            raise ValueError(f"the lookback must reach back before {first_built}")
        initial_load_df = _filter_loaded_between(
            sources["shipments"], None, first_built
        )
        summary.rebuild(sources.with_tables(shipments=initial_load_df))
    summary.refresh(sources, config)
    return summary.read()


def _iter_staged_loads(
    plan: Callable[[Sources, RunConfig], DataFrame],
    spark: SparkSession,
    data_dir: str,
    config: RunConfig,
    run_dates: Sequence[date],
) -> Iterable[tuple[DataFrame, date]]:
    """Materialize ``plan`` as of each run date and return (DataFrame, date) pairs in date order."""
    sources = Sources.from_folder(spark, data_dir)
    run_dates = sorted(run_dates)

    def stage_load(run_date: date) -> DataFrame:
        return materialize(plan(sources, config.as_it_ran_on(run_date)))

    return zip(run_concurrently(spark, stage_load, run_dates), run_dates)


def _filter_loaded_between(
    shipments: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return rows with a load date in ``[start, end)``. A ``None`` bound is open-ended."""
    if start:
        shipments = shipments.filter(F.col(LOAD_TIME) >= start_of_day(start))
    return shipments.filter(F.col(LOAD_TIME) < start_of_day(end)) if end else shipments
