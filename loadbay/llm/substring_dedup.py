"""Corpus-wide substring deduplication with a count-min sketch prefilter.

1. Each task builds a sketch of its documents' windows. The sketches are merged, and the result
   never underestimates a window's count.
2. Only windows with an estimated count of at least two are grouped exactly, by 128-bit fingerprint.
3. Words covered by confirmed duplicate windows are removed from their documents.

A fixed-size sketch would saturate as the corpus grows and stop filtering. This sketch scales with
the corpus and is never collected in one place: it is sharded by key, tasks send sparse partial
counts to each shard, and the shard's task merges them and looks up the estimates.

Each window is keyed in the sketch by its anchor (minimizer), the word 8-gram with the lowest hash.
Equal windows have equal anchors, so an anchor occurs at least as often as any window containing it.
Adjacent windows usually share an anchor, which reduces sketch updates by a factor of fourteen.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import join_by_id, settle, deduplicate_by_id
from loadbay.llm.repeats import find_duplicate_entries
from loadbay.llm.words import (
    Words,
    to_list_array,
    flatten_list_array,
    group_sums,
    group_indices,
    pair_hashes,
    concat_ranges,
    rolling_reduce,
    iter_text_blocks,
)

_ANCHOR_WORDS = 8
_SKETCH_DEPTH = 3
# At depth three, this many cells per key keeps the false positive rate below 0.2%.
_CELLS_PER_KEY = 8
_BYTES_PER_WORD = 5
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    A window is ``window_words`` consecutive words of one document, compared without normalisation.
    All occurrences are removed, including those within a single document. Duplicates are detected
    on the original input only.

    Returns:
        One row per document (see ``deduplicate_by_id``): ``doc_id``, ``text`` (the remaining words,
        joined by single spaces), ``n_words`` and ``n_removed``. Null or blank text yields ``''``
        and zeros, text shorter than a window keeps all its words, and empty input yields no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))
    candidates = settle(find_candidate_windows(docs, window_words))
    lengths = candidates.select(F.explode("length").alias("length"))
    duplicates = find_duplicate_entries(
        join_by_id(docs, candidates),
        partial(_fingerprint_windows, width=window_words),
        columns={"high": "long", "low": "long", "start": "int"},
        keys=["high", "low"],
        returned=["start"],
        expected=lengths.agg(F.sum("length")).first()[0] or 0,
    )
    return join_by_id(docs, duplicates, "left").mapInArrow(
        partial(_remove_duplicate_spans, width=window_words),
        "doc_id long, text string, n_words long, n_removed long",
    )


def find_candidate_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """Return windows with an estimated count of at least two, a superset of the true duplicates.

    Returns:
        ``doc_id`` and two parallel arrays describing runs of ``length`` consecutive windows that
        begin at word offset ``start``.
    """
    estimated_words = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    return find_duplicate_entries(
        docs,
        partial(_extract_anchors, width=window_words),
        columns={"anchor": "long", "start": "int", "length": "int"},
        keys=["anchor"],
        returned=["start", "length"],
        expected=2 * estimated_words // max(window_words - _ANCHOR_WORDS + 2, 2),
        count=count_min_estimates,
    )


def count_min_estimates(keys: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Merge sparse partial counts into one sketch shard and return each key's estimated count."""
    (key,) = keys
    width = _CELLS_PER_KEY * len(key) + 1
    estimates = np.full(len(key), np.iinfo(np.int32).max)
    for row in range(_SKETCH_DEPTH):
        cells = (pair_hashes(key, np.uint64(row)) >> np.uint64(16)).astype(
            np.int64
        ) % width
        counters = np.zeros(width, np.int32)
        np.add.at(counters, cells, weights.astype(np.int32))
        estimates = np.minimum(estimates, counters[cells])
    return estimates


def _extract_anchors(block: pa.RecordBatch, width: int) -> dict:
    """Return one entry per anchor occurrence, with the run of windows that share it."""
    words = Words(block["text"])
    anchor_words = min(_ANCHOR_WORDS, width)
    hashes = rolling_reduce(words.hashes()[0], anchor_words, pair_hashes)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost lowest hash.
    packed = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    doc_idx, starts = words.windows(width)
    minimizers = rolling_reduce(packed, width - anchor_words + 1, np.minimum)[starts]
    anchor_idx = (minimizers & _LOW_32_BITS_MASK).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    # Minimum hashes skew low, so rehash them to distribute anchors evenly across shards.
    anchor_hashes = pair_hashes(hashes[anchor_idx[run_starts]], np.uint64(width))
    return {
        "doc_id": block["doc_id"].take(doc_idx[run_starts]),
        "anchor": anchor_hashes.view(np.int64),
        "start": (starts[run_starts] - words.starts[doc_idx[run_starts]]).astype(
            np.int32
        ),
        "length": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }


def _fingerprint_windows(block: pa.RecordBatch, width: int) -> dict:
    """Return one entry per candidate window, with its 128-bit fingerprint."""
    words = Words(block["text"])
    run_starts, n_runs = flatten_list_array(block["start"])
    lengths, _ = flatten_list_array(block["length"])
    doc_idx = np.repeat(group_indices(n_runs), lengths)
    starts = concat_ranges(run_starts, lengths)
    high, low = (
        rolling_reduce(hashes, width, pair_hashes)[words.starts[doc_idx] + starts].view(
            np.int64
        )
        for hashes in words.hashes(2)
    )
    doc_id = block["doc_id"].take(doc_idx)
    return {
        "doc_id": doc_id,
        "high": high,
        "low": low,
        "start": starts.astype(np.int32),
    }


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words(block["text"])
        starts, n_windows = flatten_list_array(block["start"])
        keep_mask = ~words.covered(np.repeat(words.starts, n_windows) + starts, width)
        n_remaining = group_sums(keep_mask, words.counts)
        remaining_words = to_list_array(words.all.filter(keep_mask), n_remaining)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": pc.binary_join(remaining_words, pa.scalar(" ", words.all.type)),
                "n_words": words.counts,
                "n_removed": words.counts - n_remaining,
            }
        )
