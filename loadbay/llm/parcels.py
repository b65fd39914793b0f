"""Shuffle large numbers of small entries to their shards, packed into rows of arrays.

Shuffling one row per entry would cost several times the entry's size. Instead, a task packs each
batch of entries into one row (a "parcel") per destination shard.

The shard count grows with the corpus while the batch size is fixed, so direct routing would degrade
to one entry per parcel. Entries are therefore routed as in a radix sort: each shuffle hop resolves
one digit of the shard ID. One hop handles eight billion entries, and two handle a hundred trillion.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from loadbay.llm.words import to_list_array

# Approximate number of entries that a task buffers at a time, and that each shard receives.
_LOAD = 1 << 19
# Maximum number of parcels per batch, which leaves dozens of entries in each parcel.
_FAN_OUT = 1 << 14


class ShardRouter:
    """Shard assignment and multi-hop routing for approximately ``expected`` entries.

    Attributes:
        shards: The number of shards, a multiple of ``partitions``.
    """

    def __init__(self, expected: int, partitions: int) -> None:
        self._partitions = partitions
        self.shards = partitions * (expected // (partitions * _LOAD) + 1)
        n_hops = 1
        while _FAN_OUT**n_hops < self.shards:
            n_hops += 1
        radix = ceil(self.shards ** (1 / n_hops))
        # After each hop, an entry is within the range of this many shards that contains its target.
        self._strides = [
            radix**remaining_hops for remaining_hops in reversed(range(n_hops))
        ]

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID for each 64-bit hash."""
        return ((hashes >> np.uint64(24)) % np.uint64(self.shards)).astype(np.int32)

    def schema(self, payload_schema: str, hop: int = 0) -> str:
        """Return the output schema of ``parcels``, given the entries' array column schema."""
        return f"shard int, {payload_schema}" + (
            ", bound_for array<int>" if self._strides[hop] > 1 else ""
        )

    def parcels(
        self, entries: pa.RecordBatch, shard_ids: np.ndarray, lane: int, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack a batch of entries into parcels for one hop towards their target ``shard_ids``.

        Args:
            lane: Salt that selects the intermediate shards. It should vary between batches to avoid
                skew, and must be stable across task retries, or entries would be lost or duplicated.
        """
        stride = self._strides[hop]
        if stride > 1:
            entries = entries.append_column("bound_for", pa.array(shard_ids))
        return group_entries(
            entries, "shard", shard_ids - shard_ids % stride + lane % stride
        )

    def delivered(self, parcels: DataFrame, payload_schema: str) -> GroupedData:
        """Shuffle ``parcels`` through all hops and group them by target shard."""
        for hop in range(1, len(self._strides)):
            parcels = self._forwarded(parcels, payload_schema, hop)
        return self._by_shard(parcels)

    def _forwarded(
        self, parcels: DataFrame, payload_schema: str, hop: int
    ) -> DataFrame:
        def repack(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_entries(map(opened, batches)):
                shard_ids = batch["bound_for"].to_numpy()
                yield self.parcels(
                    batch.drop_columns("bound_for"), shard_ids, key[0].as_py(), hop
                )

        return self._by_shard(parcels).applyInArrow(
            repack, self.schema(payload_schema, hop)
        )

    def _by_shard(self, parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(self._partitions, "shard").groupBy("shard")


def rebatch_entries(
    batches: Iterable[pa.RecordBatch], multiple: int = 1
) -> Iterator[pa.RecordBatch]:
    """Combine input batches into batches of approximately ``multiple * _LOAD`` entries."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= multiple * _LOAD:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def opened(parcels: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten parcels into one row per entry, dropping the leading key column."""
    return pa.record_batch(
        {name: parcels[name].flatten() for name in parcels.column_names[1:]}
    )


def group_entries(
    entries: pa.RecordBatch, name: str, keys: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one row per distinct key, collecting each column into a list."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    entries = entries.take(np.argsort(keys, kind="stable"))
    list_cols = {
        column: to_list_array(entries[column], counts)
        for column in entries.column_names
    }
    return pa.record_batch({name: unique_keys, **list_cols})
