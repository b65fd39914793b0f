"""Ingestion of the shipment fact table from delimited extract files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.codes import first_match
from loadbay.operators.tables import union_tables, update_where
from loadbay.plans.shipments import LOAD_TIME, SHIPMENT_KEY
from loadbay.session import run_concurrently
from loadbay.sources.delimited import read_csv_leniently
from loadbay.sources.schemas import SOURCE_SCHEMAS
from loadbay.sources.scratch import materialize
from loadbay.sources.stored import StoredTable

_SCHEMA = SOURCE_SCHEMAS["shipments"]
_LOADED = "loaded"
_DISPLAY_COLUMNS = (
    "fs_serial_number",
    "fs_model",
    "fs_fact_source",
    "fs_quantity",
    LOAD_TIME,
)


class FileLoadResult(NamedTuple):
    """The two output tables of a load. Every record is in exactly one of them."""

    loaded: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per record with its key, outcome and display columns."""
        records_df = union_tables(
            [self.loaded.withColumn("outcome", F.lit(_LOADED)), self.quarantine]
        )
        return records_df.select(SHIPMENT_KEY, "outcome", *_DISPLAY_COLUMNS)


def load_shipment_files(
    spark: SparkSession, folder: str, target: str
) -> FileLoadResult:
    """Load the files in ``folder`` into ``<target>/loaded`` and ``<target>/quarantine``.

    Records that are malformed, or that no run could select because of a null load time or flag, are
    quarantined with their ``outcome`` and ``original`` fields. For malformed records, every parsed
    column except the key is set to null.
    """
    outcome = first_match(
        {
            "malformed": F.col("is_malformed") | F.isnull(SHIPMENT_KEY),
            "no_load_time": F.isnull(LOAD_TIME),
            "no_flag": F.isnull("fs_equipment") | F.isnull("fs_returned"),
        },
        default=_LOADED,
    )
    is_loaded = F.col("outcome") == _LOADED
    null_columns = {name: F.lit(None) for name in _SCHEMA.names if name != SHIPMENT_KEY}
    records_df = read_csv_leniently(spark, folder, _SCHEMA).withColumn(
        "outcome", outcome
    )
    records_df = update_where(
        records_df, F.col("outcome") == "malformed", **null_columns
    )
    # Parsing is the expensive step, so materialize once for both output tables.
    records_df = materialize(update_where(records_df, is_loaded, original=F.lit(None)))
    outputs = {
        "loaded": records_df.filter(is_loaded).select(_SCHEMA.names),
        "quarantine": records_df.filter(~is_loaded).drop("is_malformed"),
    }

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{target}/{name}").replace(outputs[name])

    return FileLoadResult(*run_concurrently(spark, write_table, outputs))
