"""DataFrame utilities shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.sources.scratch import materialize, scratch_scope

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held both off-heap and in Python, so the 64 MB default is expensive.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row
    whose text sorts last is kept. If there are no duplicates, only the ids are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents on ``doc_id`` to results that have at most a few rows per document.

    Results grow with the corpus, but compress so well that Spark underestimates their size tenfold
    and would broadcast them. The hint forces a sort-merge join regardless of size.
    """
    return docs.join(results.hint("merge"), "doc_id", how)


def get_unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step operator
    would need enough disk space for all its steps at once.
    """
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, build())


class LazyBroadcast:
    """A broadcast variable of bounded size that each task deserializes on first access."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    def get(self) -> Any:
        """Return the broadcast value, deserializing it on first access."""
        if self._value is None:
            self._value = pickle.loads(self._packed.value)
        return self._value


def match_in_chunks(
    rows: DataFrame,
    output_col: str,
    entries: DataFrame,
    chunk_chars: int,
    match: Callable[[list[Row]], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Match rows against a broadcast lookup table and store the result in ``output_col``.

    The lookup table is processed in chunks of about ``chunk_chars`` characters, so a larger table
    adds passes over the rows instead of increasing the broadcast size.

    Args:
        entries: The lookup table, with non-null string columns.
        match: Builds the result for one chunk. Receives one empty chunk if ``entries`` is empty.
        merge: Combines the results of two chunks.
    """
    chunks = _iter_chunks(entries, chunk_chars)
    rows = rows.withColumn(output_col, match(next(chunks)))
    temp_col = get_unused_column_name(rows, "latest")
    for chunk in chunks:
        rows = settle(rows).withColumn(temp_col, match(chunk))
        rows = rows.withColumn(
            output_col, merge(F.col(output_col), F.col(temp_col))
        ).drop(temp_col)
    return rows


def _iter_chunks(entries: DataFrame, chunk_chars: int) -> Iterator[list[Row]]:
    chunk, chunk_size = [], 0
    for entry in entries.toLocalIterator():
        entry_size = sum(map(len, entry)) + len(entry)
        if chunk and chunk_size + entry_size > chunk_chars:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(entry)
        chunk_size += entry_size
    yield chunk
