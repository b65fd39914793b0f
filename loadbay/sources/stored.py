"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job leaves no
table. Here each write goes to its own folder and is then committed by a small manifest that lists
the table's current folders. Uncommitted folders are never read, and nothing is ever deleted:
``StoredTable.unused_folders`` lists what a retention job can remove. Appends and upserts never
rewrite existing rows; compaction is a separate operation, ``StoredTable.compact``.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions import quoted
from loadbay.operators.joins import join_on, unreferenced_rows
from loadbay.sources.files import Journal, Record, folder_size_bytes, list_names
from loadbay.sources.scratch import materialize

Audit = Callable[[DataFrame], None]

_WRITE_ID_COLUMN = "table_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A versioned table at ``path`` that supports a single writer and concurrent readers.

    Args:
        keys: Key columns for ``upsert``, ``merge`` and ``unseen``. Matching is null-safe. Files
            are sorted by key so that lookups can skip most Parquet pages.
        day_column: Date column used to lay out the data, so that readers can prune by day.
        folder_per_day: Whether to partition by day. If false, files are only sorted by day, which
            avoids one tiny file per day when a small write spans many days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        day_column: str | None = None,
        folder_per_day: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.day_column = day_column
        self.folder_per_day = folder_per_day
        self._versions = Journal(spark, f"{self.path}/_versions")
        self._pins = Journal(spark, f"{self.path}/_pins")

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._versions.last_number()

    def notes(self, version: int | None = None) -> Record:
        """Return the writer's commit metadata for ``version`` (default: latest)."""
        version = version or self.version
        return self._versions.read(version)["notes"] if version else {}

    def read(
        self, version: int | None = None, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to ``days``."""
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return self._rows(self._versions.read(version), days)

    def appended_after(self, version: int) -> DataFrame:
        """Return the rows added by ``append`` after ``version``."""
        manifests = [
            self._versions.read(n) for n in range(version + 1, self.version + 1)
        ]
        writes = [
            manifest["writes"][-1]
            for manifest in manifests
            if manifest["action"] == "append"
        ]
        return self._rows({**self._versions.last(), "writes": writes})

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet.

        If ``day_column`` is set, only the days present in ``rows`` are scanned, so a given key
        must always have the same day.
        """
        if not self.version:
            return rows
        days = distinct_days(rows, self.day_column) if self.day_column else None
        return unreferenced_rows(
            rows, self.matching(rows, days=days), self.keys, null_safe=True
        )

    def matching(
        self,
        rows: DataFrame,
        on: Sequence[str] = (),
        days: Collection[date | None] | None = None,
    ) -> DataFrame:
        """Semi-join the table to ``rows`` on the key columns in ``on`` (default: all keys).

        The lookup keys are materialized first, so Spark knows their size and can avoid shuffling
        the table when there are few. Their range is pushed down to the scan for data skipping.
        """
        on = list(on) or self.keys
        lookup_keys = materialize(rows.select(on).distinct())
        key = F.col(on[0])
        in_range = F.lit(True)
        if lookup_keys.dtypes[0][1] in ("string", "int", "bigint"):
            low, high, has_nulls = lookup_keys.agg(
                F.min(key), F.max(key), F.max(key.isNull())
            ).first()
            in_range = key.between(low, high) | (key.isNull() & F.lit(bool(has_nulls)))

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_on(
                df.filter(in_range), lookup_keys, on, "left_semi", null_safe=True
            )

        return self._rows(self._versions.last(), days, filter_by_keys)

    def replace(
        self, rows: DataFrame, audit: Audit | None = None, **notes: object
    ) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the written data.

        ``audit`` runs on the written data before the commit. If it raises, the table is unchanged.
        """
        version = self.version + 1
        manifest = self._write("replace", version, rows, notes)
        written_rows = self._rows(manifest)
        if audit:
            audit(written_rows)
        self._versions.add(manifest, version)
        return written_rows

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows`` without modifying existing rows."""
        self._add("append", rows, notes)

    def upsert(self, rows: DataFrame, **notes: object) -> None:
        """Insert ``rows``, replacing all existing rows that have the same key.

        Only ``rows`` are written, so the write cost scales with the change, not the table size.
        """
        self._add("upsert", rows, notes)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: object,
    ) -> None:
        """Union ``changes`` with the matching existing rows, apply ``combine`` and upsert.

        Columns that exist only in ``changes`` are null in the existing rows.
        """
        if self.version:
            changes = changes.unionByName(
                self.matching(changes), allowMissingColumns=True
            )
        self.upsert(combine(changes), **notes)

    def compact(self, small_bytes: int = 128 << 20) -> int:
        """Compact the latest small folders into one and return the number compacted.

        Only the trailing run of folders that are smaller than ``small_bytes`` and are all appends
        or all upserts is compacted. Rows and notes are unchanged, and earlier folders stay in use.
        """
        version = self.version
        if not version:
            return 0
        manifest = self._versions.read(version)
        writes = manifest["writes"]
        is_upsert = manifest["writes"][-1]["overrides"]

        def is_compactable(write: Record) -> bool:
            size = folder_size_bytes(self.spark, self._folder(write["id"]))
            return write["overrides"] == is_upsert and size < small_bytes

        num_folders = len(list(takewhile(is_compactable, reversed(writes))))
        if num_folders < 2:
            return 0
        rows = self._rows({**manifest, "writes": writes[-num_folders:]}).hint(
            "rebalance"
        )
        write_id = _new_write_id(version + 1)
        target_table = StoredTable(self.spark, self.path, **manifest["layout"])
        days = target_table._write_files(rows, self._folder(write_id))
        writes = [
            *writes[:-num_folders],
            {"id": write_id, "overrides": is_upsert, "days": days},
        ]
        self._versions.add(
            {**manifest, "action": "compact", "writes": writes}, version + 1
        )
        return num_folders

    def pin(self, versions: Collection[int]) -> None:
        """Retain ``versions`` for time-travel reads, replacing any previous pins."""
        self._pins.add({"versions": sorted(versions)})

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List superseded and orphaned folders that no recent or pinned version references."""
        latest = self.version
        pinned = (self._pins.last() or {}).get("versions", [])
        retained = {*range(max(1, latest - keep_versions + 1), latest + 1), *pinned}
        referenced_ids = {
            write["id"] for n in retained for write in self._versions.read(n)["writes"]
        }
        return [
            self._folder(write_id)
            for write_id in self._partition_values(self.path, _WRITE_ID_COLUMN)
            if write_id not in referenced_ids
            and int(write_id.partition("-")[0]) <= latest
        ]

    def _add(self, action: str, rows: DataFrame, notes: Record) -> None:
        version = self.version + 1
        self._versions.add(self._write(action, version, rows, notes), version)

    def _write(
        self, action: str, version: int, rows: DataFrame, notes: Record
    ) -> Record:
        """Write the data files and return the new manifest without committing it."""
        prior_writes = []
        if action != "replace" and version > 1:
            prior_manifest = self._versions.read(version - 1)
            prior_writes = prior_manifest["writes"]
            schema = StructType.fromJson(prior_manifest["schema"])
            if dict(rows.dtypes) != {
                field.name: field.dataType.simpleString() for field in schema
            }:
                raise ValueError(
                    f"the rows do not have the columns of the table in {self.path}"
                )
            rows = rows.select(schema.names)
        write_id = _new_write_id(version)
        days = self._write_files(rows, self._folder(write_id))
        return {
            "action": action,
            "notes": notes,
            "layout": {
                "keys": self.keys,
                "day_column": self.day_column,
                "folder_per_day": self.folder_per_day,
            },
            "writes": [
                *prior_writes,
                {"id": write_id, "overrides": action == "upsert", "days": days},
            ],
            "schema": rows.schema.jsonValue(),
        }

    def _write_files(self, rows: DataFrame, folder: str) -> list[str]:
        """Write ``rows`` as Parquet and return their distinct days, if ``day_column`` is set."""
        if not self.day_column:
            (
                rows.sortWithinPartitions(self.keys[0]) if self.keys else rows
            ).write.parquet(folder)
            return []
        # Rebalancing keeps a small day in one task and splits a large day across many.
        rebalanced = rows.hint("rebalance", self.day_column)
        if self.folder_per_day:
            rebalanced.write.partitionBy(self.day_column).parquet(folder)
            return self._partition_values(folder, self.day_column)
        rebalanced.sortWithinPartitions(self.day_column).write.parquet(folder)
        written_rows = self.spark.read.schema(rows.schema).parquet(folder)
        return sorted(
            map(_day_partition_value, distinct_days(written_rows, self.day_column))
        )

    def _rows(
        self,
        manifest: Record,
        days: Collection[date | None] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the rows of a manifest.

        ``key_filter`` runs before upserts are resolved, so it must keep or drop all rows of a key.
        """
        schema, writes = StructType.fromJson(manifest["schema"]), manifest["writes"]
        if days is not None:
            requested_days = set(map(_day_partition_value, days))
            writes = [
                write for write in writes if requested_days.intersection(write["days"])
            ]
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        )
        folders = [self._folder(write["id"]) for write in writes]
        rows = reader.option("basePath", self.path).parquet(*folders)
        if days is not None:
            rows = rows.filter(_day_predicate(manifest["layout"]["day_column"], days))
        if key_filter:
            rows = key_filter(rows)
        if upsert_ids := [write["id"] for write in writes[1:] if write["overrides"]]:
            rows = _drop_superseded_rows(rows, manifest["layout"]["keys"], upsert_ids)
        return rows.selectExpr(*map(quoted, schema.names))

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/{_WRITE_ID_COLUMN}={write_id}"

    def _partition_values(self, folder: str, column: str) -> list[str]:
        names = list_names(self.spark, folder)
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]


class StoredFiles:
    """An atomically replaced set of files for a downstream system, such as an export."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._versions = Journal(spark, f"{self.path}/_versions")

    def replace(self, write_files: Callable[[str], None]) -> str:
        """Call ``write_files`` on a new folder, commit it as current and return its path."""
        version = self._versions.last_number() + 1
        write_id = _new_write_id(version)
        write_files(f"{self.path}/{write_id}")
        self._versions.add({"folder": write_id}, version)
        return f"{self.path}/{write_id}"

    def current(self) -> str:
        """Return the path of the latest committed folder."""
        manifest = self._versions.last()
        if manifest is None:
            raise FileNotFoundError(f"no complete set of files in {self.path}")
        return f"{self.path}/{manifest['folder']}"


class StoredSteps:
    """Intermediate results checkpointed under ``path``, so a resumed job can reuse them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def store(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's output, calling ``compute`` only if no result is committed yet."""
        table = StoredTable(self.spark, f"{self.path}/{name}")
        return table.read() if table.version else table.replace(compute())


def distinct_days(rows: DataFrame, day_column: str) -> list[date | None]:
    """Collect a date column's distinct values. Dates have low cardinality, so this is safe."""
    return [day for (day,) in rows.select(day_column).distinct().collect()]


def _day_partition_value(day: date | None) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _day_predicate(day_column: str, days: Collection[date | None]) -> str:
    """Build a SQL predicate that supports both partition pruning and Parquet pushdown."""
    literals = (
        ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days))) or "NULL"
    )
    condition = f"{quoted(day_column)} IN ({literals})"
    return f"{condition} OR {quoted(day_column)} IS NULL" if None in days else condition


def _new_write_id(version: int) -> str:
    """Generate a write ID that sorts by version and does not collide with failed attempts."""
    return f"{version:08d}-{uuid4().hex[:12]}"


def _drop_superseded_rows(
    rows: DataFrame, keys: list[str], upsert_ids: list[str]
) -> DataFrame:
    """Drop the rows that were written before the last upsert of their key."""
    rows = rows.withColumn(
        "_version", F.substring_index(_WRITE_ID_COLUMN, "-", 1).cast("int")
    )
    upserted = rows.filter(F.col(_WRITE_ID_COLUMN).isin(upsert_ids))
    last_upsert = upserted.groupBy(keys).agg(F.max("_version").alias("_last_upsert"))
    joined = join_on(
        rows.drop(_WRITE_ID_COLUMN), last_upsert, keys, "left", null_safe=True
    )
    return joined.filter("_version >= coalesce(_last_upsert, 0)")
