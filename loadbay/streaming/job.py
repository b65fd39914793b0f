"""Base classes and the file source shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.config import RunConfig
from loadbay.functions.comparison import EXACT
from loadbay.operators.tables import union_tables
from loadbay.plans.shipments import SHIPMENT_KEY
from loadbay.session import run_concurrently
from loadbay.sources.catalog import Sources, validate_schema
from loadbay.sources.files import escape_glob_path
from loadbay.sources.schemas import SOURCE_SCHEMAS
from loadbay.sources.scratch import materialize, scratch_scope
from loadbay.sources.stored import StoredTable

_NEW_FILE = "new_file"


def read_arrivals(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from the Parquet files under ``input_path``, including subfolders.

    The first row of each file carries the file path in ``new_file`` for schema validation.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path).withColumn(
        _NEW_FILE, F.expr("if(_metadata.row_index = 0, _metadata.file_path, NULL)")
    )


class StreamJob(ABC):
    """Base class for jobs that maintain ``<target>/table``. All restart state lives in ``target``.

    Args:
        sources: The static (non-streaming) source tables.
    """

    arriving_table: ClassVar[str] = "shipments"
    keys: ClassVar[Sequence[str]] = ()
    day_column: ClassVar[str | None] = None

    def __init__(self, sources: Sources, config: RunConfig, target: str) -> None:
        if config.comparison is not EXACT:
            raise ValueError(
                "streaming jobs match stored keys exactly and cannot fold text"
            )
        self.sources = sources
        self.config = config
        self.target = target
        self.table = StoredTable(
            sources.spark, f"{target}/table", self.keys, self.day_column
        )

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        A file that is missing a declared column fails the query before its batch changes any
        table. Once the file is fixed, a restart reprocesses that batch.

        Args:
            every: Trigger interval, such as '5 minutes'. If omitted, process all available data
                and stop.
            compact_every: Number of batches between compactions. A running stream has to compact
                its own tables, since each table supports only one writer at a time.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.sources.spark):
                self.apply(self._checked(materialize(batch)))
            if compact_every and (batch_id + 1) % compact_every == 0:
                for table in self.stored_tables():
                    table.compact()

        selected = self.select(stream.drop(_NEW_FILE))
        if _NEW_FILE in stream.columns:
            # Pass file paths as separate rows: a missing column reads as null, so ``select``
            # could filter out every row of an invalid file.
            selected = union_tables([selected, stream.select(_NEW_FILE).dropna()])
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            selected.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.target}/progress")
            .trigger(**trigger)
            .start()
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()

    def stored_tables(self) -> list[StoredTable]:
        """Return all tables that the job writes, for compaction and retention."""
        return [self.table]

    def _checked(self, batch: DataFrame) -> DataFrame:
        """Validate the schema of each input file in the batch and return only the data rows."""
        if _NEW_FILE not in batch.columns:
            return batch
        spark = self.sources.spark

        def validate(uri: str) -> None:
            validate_schema(
                self.arriving_table, spark.read.parquet(escape_glob_path(uri)), uri
            )

        run_concurrently(
            spark,
            validate,
            [uri for (uri,) in batch.select(_NEW_FILE).dropna().collect()],
        )
        return batch.filter(F.isnull(_NEW_FILE)).drop(_NEW_FILE)

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs. Spark pushes this down to the scan."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Process a batch of selected rows. Must be idempotent under full or partial replay."""


class LedgerJob(StreamJob):
    """A job that deduplicates through a ledger, so ``absorb`` processes each key exactly once.

    New rows are appended to the ledger first. The table update is then committed atomically with
    the ledger version it reflects. If the job fails between the two, the next batch applies the
    pending rows. Recovery does not depend on batch IDs, so it also survives a lost checkpoint.
    """

    arrival_key: ClassVar[str] = SHIPMENT_KEY
    arrival_day: ClassVar[str | None] = "load_day"

    def __init__(self, sources: Sources, config: RunConfig, target: str) -> None:
        super().__init__(sources, config, target)
        self.ledger = StoredTable(
            sources.spark,
            f"{target}/ledger",
            keys=[self.arrival_key],
            day_column=self.arrival_day,
            folder_per_day=False,
        )

    def apply(self, batch: DataFrame) -> None:
        self.ledger.append(self.ledger.unseen(batch).distinct())
        self.absorb(self.new_to(self.table), ledger_version=self.ledger.version)

    def new_to(self, table: StoredTable) -> DataFrame:
        """Return the ledger rows that have not been applied to ``table`` yet."""
        return self.ledger.appended_after(get_applied_ledger_version(table))

    def stored_tables(self) -> list[StoredTable]:
        return [*super().stored_tables(), self.ledger]

    @abstractmethod
    def absorb(self, new_rows: DataFrame, **notes: object) -> None:
        """Apply ``new_rows`` to the table in a single commit with ``notes`` as its metadata."""


def get_applied_ledger_version(table: StoredTable) -> int:
    """Return the last ledger version applied to ``table``, or 0 if there is none."""
    return table.notes().get("ledger_version", 0)
