"""Streaming jobs that ingest, count, sessionize and match shipments and returns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.config import UNKNOWN_KEY
from loadbay.functions.codes import flag_equals
from loadbay.functions.dates import hour_start
from loadbay.operators.joins import join_on, referenced_rows
from loadbay.operators.ordering import merge_spans
from loadbay.operators.tables import union_tables, project
from loadbay.plans.shipments import (
    LOAD_TIME,
    SHIPMENT_KEY,
    filter_shipped_equipment,
    order_numbers,
    source_system,
    total_quantity,
    unit_movements,
    with_load_day,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import distinct_days
from loadbay.streaming.job import LedgerJob, StreamJob, get_applied_ledger_version

_REQUIRED_KEYS = (
    "fs_order_info_key",
    "fs_customer_billto_key",
    "fs_job_key",
    "fs_product_key",
)
_COUNT_COLUMNS = ("shipment_count", "eligible_count", "return_count", "unkeyed_count")


class ShipmentIngest(StreamJob):
    """Ingest each shipment exactly once, partitioned by load day.

    Batches are deduplicated against the table itself, so no separate ledger is needed.
    """

    keys = (SHIPMENT_KEY,)
    day_column = "load_day"

    def select(self, stream: DataFrame) -> DataFrame:
        return with_load_day(stream)

    def apply(self, batch: DataFrame) -> None:
        self.table.append(self.table.unseen(batch).distinct())


class LoadMonitor(LedgerJob):
    """Count shipments, returns and rows with missing foreign keys per hour and source system.

    Late rows update the hourly window that they belong to.
    """

    keys = ("window_start", "source_system")

    def select(self, stream: DataFrame) -> DataFrame:
        missing_key_flags = (
            F.isnull(name) | (F.col(name) == UNKNOWN_KEY) for name in _REQUIRED_KEYS
        )
        return project(
            with_load_day(stream.dropna(subset=LOAD_TIME)),
            SHIPMENT_KEY,
            "load_day",
            window_start=hour_start(LOAD_TIME),
            source_system=source_system(),
            shipment_count=F.lit(1),
            eligible_count=(
                flag_equals("fs_equipment", 1) & flag_equals("fs_returned", 0)
            ).cast("int"),
            return_count=flag_equals("fs_returned", 1).cast("int"),
            unkeyed_count=F.greatest(*missing_key_flags).cast("int"),
        )

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        self.table.merge(
            new_rows, lambda df: df.groupBy(*self.keys).agg(*sums), **notes
        )


class OrderWaves(LedgerJob):
    """Sessionize each order's shipments into waves separated by gaps of more than 24 hours.

    The table keeps both open and closed waves, so a late row can extend or merge them.
    """

    keys = ("so_number",)

    def select(self, stream: DataFrame) -> DataFrame:
        shipments = with_load_day(
            filter_shipped_equipment(stream).dropna(subset=LOAD_TIME)
        )
        return shipments.select(
            SHIPMENT_KEY, "load_day", LOAD_TIME, "fs_order_info_key", "fs_quantity"
        )

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        order_shipments = join_on(
            new_rows, order_numbers(self.sources).dropna(), "fs_order_info_key"
        )
        # Same-day shipments always share a wave, so pre-aggregating by day leaves few intervals
        # to merge, even for a huge order.
        daily_intervals = order_shipments.groupBy("so_number", "load_day").agg(
            F.min(LOAD_TIME).alias("wave_start"),
            F.max(LOAD_TIME).alias("wave_end"),
            F.count("*").alias("shipment_count"),
            total_quantity().alias("quantity"),
        )
        self.table.merge(daily_intervals, self._waves, **notes)

    def _waves(self, intervals: DataFrame) -> DataFrame:
        def add_session_gap(end: Column) -> Column:
            return end + F.expr("INTERVAL 24 HOURS")

        sum_cols = ["shipment_count", "quantity"]
        return merge_spans(
            intervals, self.keys, "wave_start", "wave_end", add_session_gap, sum_cols
        )


class ReturnMatches(LedgerJob):
    """Match each return to shipments of the same serial number in the preceding ``within_days``.

    A pair is appended once both of its rows have arrived, in either order.
    """

    within_days = 30

    def select(self, stream: DataFrame) -> DataFrame:
        movements = with_load_day(unit_movements(stream))
        return movements.select(
            SHIPMENT_KEY, "load_day", LOAD_TIME, "fs_serial_number", "fs_returned"
        )

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        if version := get_applied_ledger_version(self.table):
            offsets = [
                timedelta(n) for n in range(-self.within_days, self.within_days + 1)
            ]
            days = {
                day + offset
                for day in distinct_days(new_rows, "load_day")
                for offset in offsets
            }
            history = self.ledger.read(version, days=days)
            history = materialize(
                referenced_rows(history, new_rows, "fs_serial_number")
            )
            pairs = [
                self._pairs(new_rows, history.unionByName(new_rows)),
                self._pairs(history, new_rows),
            ]
        else:
            pairs = [self._pairs(new_rows, new_rows)]
        self.table.append(union_tables(pairs), **notes)

    def _pairs(self, returns: DataFrame, shipments: DataFrame) -> DataFrame:
        """Range-join returns to shipments by exploding each return over its lookback days.

        Including the day in the join key also reduces skew from frequent serial numbers.
        """
        days_back = F.explode(F.sequence(F.lit(0), F.lit(self.within_days)))
        exploded_returns = project(
            returns.filter("fs_returned = 1").withColumn("days_back", days_back),
            return_key=SHIPMENT_KEY,
            serial_number="fs_serial_number",
            return_load_time=LOAD_TIME,
            day=F.date_sub("load_day", "days_back"),
        )
        outbound_shipments = project(
            shipments.filter("fs_returned = 0"),
            shipment_key=SHIPMENT_KEY,
            serial_number="fs_serial_number",
            shipment_load_time=LOAD_TIME,
            day="load_day",
        )
        returned_at = F.col("return_load_time")
        window_start = returned_at - F.make_dt_interval(F.lit(self.within_days))
        # Spark underestimates exploded rows and might broadcast them, so hint a sort-merge join.
        pairs = join_on(
            exploded_returns.hint("merge"), outbound_shipments, ["serial_number", "day"]
        )
        return pairs.filter(
            F.col("shipment_load_time").between(window_start, returned_at)
        ).select(
            "return_key",
            "shipment_key",
            "serial_number",
            "return_load_time",
            "shipment_load_time",
        )
