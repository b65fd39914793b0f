"""Helpers for sharing rows across past runs by tracking the run dates that include each row."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.functions.dates import day_literal, start_of_day
from loadbay.plans.shipments import LOAD_TIME

RUN_DATES = "run_dates"


def run_date_if_in_lookback(run_date: date, config: RunConfig) -> Column:
    """Return the run date if the shipment was loaded in that run's lookback window, else null."""
    start = config.as_it_ran_on(run_date).cutoff
    end = run_date + timedelta(days=1)
    in_lookback = (F.col(LOAD_TIME) > start_of_day(start)) & (
        F.col(LOAD_TIME) < start_of_day(end)
    )
    return F.when(in_lookback, day_literal(run_date))


def with_run_dates(
    shipments: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    run_dates: Sequence[date],
) -> DataFrame:
    """Group shipments by ``keys`` and collect the ``run_dates`` whose lookback includes them."""
    date_aggs = [
        F.max(run_date_if_in_lookback(run_date, config)) for run_date in run_dates
    ]
    return shipments.groupBy(*keys).agg(
        F.array_compact(F.array(*date_aggs)).alias(RUN_DATES)
    )


def merge_run_dates(df: DataFrame, key: str, run_dates: Sequence[date]) -> DataFrame:
    """Group by ``key`` and collect the ``run_dates`` present in any row of each group."""
    date_literals = map(day_literal, run_dates)
    date_aggs = [
        F.max(F.when(F.array_contains(RUN_DATES, day), day)) for day in date_literals
    ]
    return df.groupBy(key).agg(F.array_compact(F.array(*date_aggs)).alias(RUN_DATES))


def filter_by_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Filter to the rows included in the given run and drop the ``run_dates`` column."""
    return df.filter(F.array_contains(RUN_DATES, day_literal(run_date))).drop(RUN_DATES)
