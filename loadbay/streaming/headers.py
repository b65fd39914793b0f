"""A local replica of the legacy system's order headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.config import RunConfig
from loadbay.operators.aggregates import top_row_per_key
from loadbay.sources.catalog import Sources
from loadbay.sources.stored import StoredTable
from loadbay.streaming.job import LedgerJob

_ORDER_NUMBER = "soh_sales_order_number"
# The header key increases with each version, so it comes first and determines the ranking.
_VERSION_COLUMNS = (
    "soh_header_key",
    "soh_order_entry_date",
    "soh_customer_po_number",
    "soh_sales_office_po_number",
    "soh_job_number",
)


class HeaderUpsert(LedgerJob):
    """Maintain each order's latest header and version count, regardless of arrival order.

    Headers without an order number go to ``quarantine``.
    """

    arriving_table = "history_headers"
    keys = (_ORDER_NUMBER,)
    arrival_key = "soh_header_key"
    arrival_day = None

    def __init__(self, sources: Sources, config: RunConfig, target: str) -> None:
        super().__init__(sources, config, target)
        self.quarantine = StoredTable(sources.spark, f"{target}/without_order_number")

    def stored_tables(self) -> list[StoredTable]:
        return [*super().stored_tables(), self.quarantine]

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(_ORDER_NUMBER, *_VERSION_COLUMNS)

    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        self.quarantine.append(
            self.new_to(self.quarantine).filter(F.isnull(_ORDER_NUMBER)), **notes
        )
        versions = new_rows.dropna(subset=_ORDER_NUMBER).withColumn(
            "version_count", F.lit(1)
        )
        count_agg = F.sum("version_count").alias("version_count")
        self.table.merge(
            versions,
            lambda df: top_row_per_key(df, self.keys, _VERSION_COLUMNS, count_agg),
            **notes,
        )
