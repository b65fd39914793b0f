"""Stable surrogate IDs for address keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import day_literal
from loadbay.plans.addresses import assign_address_ids
from loadbay.sources.stored import StoredTable


class AddressRegister:
    """Append-only mapping from each staged address key to a stable surrogate ID.

    Row IDs in staged tables are regenerated on every run, so they cannot serve as foreign keys.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, keys=["warehouse_id"])

    def append(self, addresses: DataFrame, run_date: date) -> None:
        """Append a run's new address keys, assigning IDs after the current maximum."""
        keys_df = (
            addresses.dropna(subset="warehouse_id")
            .groupBy("warehouse_id")
            .agg(F.min("equipment_address").alias("equipment_address"))
        )
        new_keys_df = self.table.unseen(keys_df).withColumn(
            "first_run", day_literal(run_date)
        )
        self.table.append(assign_address_ids(new_keys_df, start=self._last_id() + 1))

    def read(self) -> DataFrame:
        """Return each address key with its type, first run date and ID."""
        return self.table.read()

    def _last_id(self) -> int:
        if not self.table.version:
            return 0
        return self.read().agg(F.max("id")).first()[0] or 0
