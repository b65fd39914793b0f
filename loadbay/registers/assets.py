"""Register of units installed at customer sites."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.aggregates import top_row_per_key
from loadbay.plans.shipments import LOAD_TIME, SHIPMENT_KEY, unit_movements
from loadbay.sources.stored import StoredTable

_SERIAL = "fs_serial_number"
_DETAIL_COLUMNS = (
    "fs_order_info_key",
    "fs_customer_billto_key",
    "fs_job_key",
    "fs_product_key",
    "fs_model",
)
_MOVEMENT_COLUMNS = (LOAD_TIME, SHIPMENT_KEY, "fs_returned", *_DETAIL_COLUMNS)


class AssetRegister:
    """Units keyed by serial number: a shipment upserts a unit and a return soft-deletes it.

    The table stores each unit's latest movement, including returns. Returns act as tombstones:
    they are hidden from readers but prevent a late or replayed batch from restoring the unit.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, keys=[_SERIAL])

    def merge(self, shipments: DataFrame) -> None:
        """Merge a batch of shipment fact rows. Batches may arrive out of order."""
        movements_df = unit_movements(shipments).select(_SERIAL, *_MOVEMENT_COLUMNS)
        self.table.merge(
            movements_df, lambda df: top_row_per_key(df, [_SERIAL], _MOVEMENT_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return each installed unit with its latest shipment."""
        installed_df = self.table.read().filter("fs_returned = 0")
        return installed_df.select(_SERIAL, SHIPMENT_KEY, *_DETAIL_COLUMNS, LOAD_TIME)
