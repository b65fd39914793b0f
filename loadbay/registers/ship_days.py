"""Summary by ship date that handles late-arriving rows, even those loaded months after shipping."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.operators.joins import star_join
from loadbay.plans.shipments import (
    LOAD_TIME,
    deduplicate_shipments,
    eligible_shipments,
    filter_shipped_equipment,
    ship_dates,
    total_quantity,
)
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import StoredTable, distinct_days


class ShipDaySummary:
    """Equipment shipments aggregated by ship date and product, partitioned by ship date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, keys=["ship_date"], day_column="ship_date"
        )

    def rebuild(self, sources: Sources) -> None:
        """Rebuild the summary from the full shipment history."""
        self.table.replace(_summarise(_with_ship_date(sources["shipments"], sources)))

    def refresh(self, sources: Sources, config: RunConfig) -> None:
        """Overwrite only the ship dates of rows loaded in the run's lookback window.

        Affected dates are recomputed in full. Adding only the window's rows would double-count
        those already processed by an earlier run.
        """
        affected_dates = distinct_days(
            _with_ship_date(eligible_shipments(sources, config), sources), "ship_date"
        )
        affected_df = sources["shipments"].filter(
            _ship_date_predicate(set(affected_dates), sources)
        )
        self.table.upsert(_summarise(_with_ship_date(affected_df, sources)))

    def read(self) -> DataFrame:
        """Return the summary. Shipments without a valid ship date are grouped under null."""
        return self.table.read()


def _ship_date_predicate(dates: Collection[date | None], sources: Sources) -> Column:
    """Build a filter for ``dates`` on the fact table's raw date key, allowing predicate pushdown.

    The key list is bounded by the date dimension. ``None`` matches null keys, orphaned keys and
    keys without a valid date.
    """
    date_key_col = F.col("fs_shipdate_key")
    date_dim_rows = ship_dates(sources).collect()
    if None in dates:
        return date_key_col.isNull() | ~date_key_col.isin(
            [key for key, day in date_dim_rows if day not in dates]
        )
    return date_key_col.isin([key for key, day in date_dim_rows if day in dates])


def _with_ship_date(shipments_df: DataFrame, sources: Sources) -> DataFrame:
    return star_join(
        filter_shipped_equipment(shipments_df).dropna(subset=LOAD_TIME),
        [ship_dates(sources)],
    )


def _summarise(shipments_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_shipments(
        shipments_df, "ship_date", "fs_product_key", "fs_quantity", LOAD_TIME
    )
    return deduped_df.groupBy("ship_date", "fs_product_key").agg(
        F.count("*").alias("shipment_count"),
        total_quantity().alias("quantity"),
        F.max(LOAD_TIME).alias("last_load_time"),
    )
