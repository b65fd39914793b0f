"""Duplicate key detection for workloads that emit an entry for most words in a text.

Entries are packed into batches (see ``parcels``), sharded by key and counted. Duplicates are then
shuffled back in the same format, sharded by document.

Map-side pre-aggregation prevents hot keys from overloading a shard. When entries in a batch share a
key, only the first is sent to that key's shard, weighted by their count. The rest are known
duplicates and are spread evenly across shards with weight zero. However many batches contain a key,
its shard retains only one entry for it between counting passes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.llm.parcels import ShardRouter, group_entries, rebatch_entries, opened
from loadbay.llm.words import dense_ids, pair_hashes, pair_ids, iter_text_blocks
from loadbay.session import shuffle_partitions

# Sentinel for an entry that a shard has emitted but still retains. Input weights are capped at 2.
_RETURNED_WEIGHT = 3

Counter = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def exact_counts(keys: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Return, for each entry, the total weight of all entries with the same key."""
    group_ids = _compute_group_ids(keys)
    return np.bincount(group_ids, weights)[group_ids]


def find_duplicate_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], dict],
    *,
    columns: Mapping[str, str],
    keys: Sequence[str],
    returned: Sequence[str],
    expected: int,
    count: Counter = exact_counts,
) -> DataFrame:
    """Return the entries whose key has a count of at least two, in no particular order.

    Each document with duplicates produces one row containing ``doc_id`` and parallel arrays.

    Args:
        docs: Documents with a unique ``doc_id`` and a ``text`` column.
        extract_entries: Maps a block of documents to the ``doc_id`` and ``columns`` of its entries.
        columns: Spark type of each entry column.
        keys: Key columns, all of which are 64-bit hashes.
        returned: Columns to include in the output.
        expected: Estimated number of entries, used only to choose the shard count.
        count: Computes exact counts or upper-bound estimates for the keys in one shard.
    """
    router = ShardRouter(expected, shuffle_partitions(docs.sparkSession))

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pa.record_batch(extract_entries(block))
            for block in iter_text_blocks(batches)
        )
        for batch in rebatch_entries(
            block.select(["doc_id", *columns]) for block in blocks
        ):
            yield _pack_weighted_entries(batch, keys, router)

    def emit_duplicates(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        duplicates = _find_shard_duplicates(map(opened, batches), keys, count)
        for batch in rebatch_entries(
            entries.select(["doc_id", *returned]) for entries in duplicates
        ):
            yield router.parcels(
                batch, _get_doc_shards(batch, router), shard_key[0].as_py()
            )

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = pa.concat_batches(list(map(opened, batches)))
        yield group_entries(
            entries.select(returned), "doc_id", entries["doc_id"].to_numpy()
        )

    array_fields = {
        name: f"{name} array<{data_type}>" for name, data_type in columns.items()
    }
    output_fields = ", ".join(map(array_fields.get, returned))
    entry_schema = ", ".join(
        ["doc_id array<long>", *array_fields.values(), "weight array<byte>"]
    )
    result_schema = f"doc_id array<long>, {output_fields}"
    # Shard assignment depends on row order, so sort to keep task retries deterministic.
    packed = docs.sortWithinPartitions("doc_id").mapInArrow(
        shard_entries, router.schema(entry_schema)
    )
    results = router.delivered(packed, entry_schema).applyInArrow(
        emit_duplicates, router.schema(result_schema)
    )
    return router.delivered(results, result_schema).applyInArrow(
        group_by_document, f"doc_id long, {output_fields}"
    )


def _pack_weighted_entries(
    batch: pa.RecordBatch, keys: Sequence[str], router: ShardRouter
) -> pa.RecordBatch:
    hashes = _get_key_arrays(batch, keys)
    group_ids = _compute_group_ids(hashes)
    is_first = _is_first_in_group(group_ids)
    weights = np.zeros(len(batch), np.int8)
    weights[is_first] = np.minimum(np.bincount(group_ids), 2)
    shard_ids = router.shard_of(hashes[0])
    salt = int(_get_doc_shards(batch[:1], router)[0])
    duplicate_idx = np.flatnonzero(~is_first)
    shard_offsets = (
        np.arange(len(duplicate_idx)) * router.shards // max(len(duplicate_idx), 1)
    )
    shard_ids[duplicate_idx] = (salt + shard_offsets) % router.shards
    return router.parcels(
        batch.append_column("weight", pa.array(weights)), shard_ids, salt
    )


def _find_shard_duplicates(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], count: Counter
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's duplicate entries. Only shards with hot keys are counted in chunks."""
    state: list[pa.RecordBatch] = []
    for entries in rebatch_entries(batches, multiple=2):
        is_known_duplicate = entries["weight"].to_numpy() == 0
        yield entries.filter(is_known_duplicate)
        entries = pa.concat_batches([*state, entries.filter(~is_known_duplicate)])
        weights = entries["weight"].to_numpy()
        is_duplicate = count(_get_key_arrays(entries, keys), weights) >= 2
        yield entries.filter(is_duplicate & (weights != _RETURNED_WEIGHT))
        state = [
            entries.filter(~is_duplicate),
            _deduplicate_by_key(entries.filter(is_duplicate), keys),
        ]


def _deduplicate_by_key(
    duplicates: pa.RecordBatch, keys: Sequence[str]
) -> pa.RecordBatch:
    deduped = duplicates.filter(
        _is_first_in_group(_compute_group_ids(_get_key_arrays(duplicates, keys)))
    ).drop_columns("weight")
    return deduped.append_column(
        "weight", pa.array(np.full(len(deduped), _RETURNED_WEIGHT, np.int8))
    )


def _get_doc_shards(entries: pa.RecordBatch, router: ShardRouter) -> np.ndarray:
    return router.shard_of(
        pair_hashes(entries["doc_id"].to_numpy().view(np.uint64), np.uint64(1))
    )


def _get_key_arrays(entries: pa.RecordBatch, keys: Sequence[str]) -> list[np.ndarray]:
    return [entries[name].to_numpy().view(np.uint64) for name in keys]


def _compute_group_ids(keys: list[np.ndarray]) -> np.ndarray:
    return reduce(pair_ids, map(dense_ids, keys))


def _is_first_in_group(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0
