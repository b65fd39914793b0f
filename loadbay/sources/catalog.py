"""Catalog of a run's source tables."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.dates import day_literal
from loadbay.session import run_concurrently
from loadbay.sources.schemas import SOURCE_SCHEMAS, find_schema_mismatches

# Optional table for warehouses that store ship-to customers separately. It has the same schema as
# ``customer_sites``, which is used for both bill-to and ship-to unless this table is provided.
SHIPTO_SITES = "shipto_sites"
DECLARED_SCHEMAS = {**SOURCE_SCHEMAS, SHIPTO_SITES: SOURCE_SCHEMAS["customer_sites"]}


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


class Sources:
    """Source tables by name, loaded lazily and projected to their declared columns.

    Loading a table with a missing column raises ``SourceSchemaError``. Parquet would otherwise
    return nulls for that column, and a job could overwrite a valid table with incorrect data.

    Args:
        table_loader: Function that loads a table by name.
        tables: DataFrames to use instead of loading the corresponding tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_loader: Callable[[str], DataFrame],
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._open_table = table_loader
        self._given = dict(tables or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources from ``<folder>/<table>.parquet`` files or directories."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> "Sources":
        """Create sources from tables registered in the Spark catalog as ``<database>.<table>``."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(name, self._table(name))

    def shipments_of_days(
        self, start_date: date, end_date: date | None = None
    ) -> DataFrame:
        """Return at least the shipment fact rows loaded in the inclusive date range.

        Uses partition pruning if the table is partitioned by ``load_day``. Without that column,
        all rows are returned.
        """
        fact_df = self._table("shipments")
        if "load_day" in fact_df.columns:
            date_bounds = day_literal(start_date), day_literal(end_date or date.max)
            fact_df = fact_df.filter(fact_df["load_day"].between(*date_bounds))
        return _select_declared_columns("shipments", fact_df)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """Return a copy with some tables overridden, e.g. by a JDBC read or a micro-batch."""
        if unknown_names := tables.keys() - DECLARED_SCHEMAS.keys():
            raise KeyError(f"not source tables: {sorted(unknown_names)}")
        validated_tables = {
            name: validate_schema(name, df) for name, df in tables.items()
        }
        new_sources = Sources(
            self.spark, self._open_table, {**self._given, **validated_tables}
        )
        new_sources._opened = self._opened
        return new_sources

    def check(self, names: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> None:
        """Load and validate the tables concurrently, so a multi-step job fails fast."""
        run_concurrently(self.spark, self._table, names)

    def _table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name == SHIPTO_SITES:
            return self._table("customer_sites")
        if name not in self._opened:
            self._opened[name] = validate_schema(name, self._open_table(name))
        return self._opened[name]


def validate_schema(
    name: str, df: DataFrame, file_path: str | None = None
) -> DataFrame:
    """Return ``df`` if it has the declared columns and types, or raise ``SourceSchemaError``."""
    if mismatches := find_schema_mismatches(DECLARED_SCHEMAS[name], df.schema):
        message = "; ".join(f"{name}.{mismatch}" for mismatch in mismatches)
        raise SourceSchemaError(f"{file_path}: {message}" if file_path else message)
    return df


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    declared_cols = DECLARED_SCHEMAS[name].names
    return df if df.columns == declared_cols else df.selectExpr(*declared_cols)
