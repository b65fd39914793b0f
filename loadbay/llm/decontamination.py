"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern search.

The alphabet is the benchmark vocabulary, and the patterns are its word n-grams. The search hashes
the block of words at the end of the current window. A shift table gives how far the window can
advance without missing a match. When the shift is zero, the block's hash selects a bucket of
candidate patterns with that suffix, which are verified word by word.

The patterns are broadcast, so the corpus is read once and never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadbay.llm.corpus import LazyBroadcast, match_in_chunks, get_unused_column_name
from loadbay.llm.words import (
    LOWER_CASE,
    Words,
    to_list_array,
    map_text_blocks,
    group_indices,
    pair_hashes,
    concat_ranges,
    group_offsets,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_CASE
)
_BLOCK_WORDS = 3
# Positions scanned per cursor. All cursors in a block of texts advance in one vectorized step.
_LANE_WORDS = 256
_FINDINGS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._bits = min(max(patterns.size.bit_length() + 2, 12), 24)

        words = patterns.ravel()
        starts = np.arange(0, patterns.size, self.length)
        suffix_offset = self.length - self._block
        self._shifts = np.full(1 << self._bits, min(suffix_offset + 1, 255), np.uint8)
        for shift in reversed(range(min(suffix_offset + 1, 255))):
            self._shifts[self._block_hashes(words, starts + suffix_offset - shift)] = (
                shift
            )
        buckets = self._buckets_at(words, starts)
        self._by_bucket = np.argsort(buckets)
        self._buckets = buckets[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        starts = self._unskippable(words)
        buckets = self._buckets_at(words, starts)
        slot, end = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        matches = np.full(len(starts), -1)
        pending = np.flatnonzero(slot < end)
        while len(pending):
            pattern = self._by_bucket[slot[pending]]
            windows = words[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self._patterns[pattern]).all(axis=1)
            matches[pending[is_match]] = pattern[is_match]
            slot[pending] += 1
            pending = pending[~is_match & (slot[pending] < end[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def _unskippable(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate match positions, where the shift is zero."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, max(n_positions, 0), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    def _buckets_at(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute bucket keys from the suffix hash, plus a prefix hash to split common suffixes."""
        suffix_hashes = self._block_hashes(words, starts + self.length - self._block)
        return suffix_hashes << self._bits | self._block_hashes(words, starts)

    def _block_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = pair_hashes(hashes, words[starts + offset].astype(np.uint64))
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


class BenchmarkIndex:
    """An index from word n-grams to the benchmark items that contain them.

    Each n-gram length has its own matcher, so one short item does not reduce every shift distance.
    """

    def __init__(self, items: Sequence[tuple[str, str]], window_words: int) -> None:
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        words = Words(
            pa.array([text for _, text in items], pa.string()), _ALPHANUMERIC_TABLE
        )
        self._item_ids = ids.dictionary
        text_to_item = ids.indices.to_numpy()
        self._vocabulary, word_ids = words.encode()
        word_ids = word_ids.astype(np.int32)
        self._searches = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            text, start = words.windows(length)
            length_mask = lengths[text] == length
            windows = word_ids[start[length_mask, None] + np.arange(length)]
            patterns, pattern = np.unique(windows, axis=0, return_inverse=True)
            pattern, item = _distinct_pairs(
                pattern.ravel(), text_to_item[text[length_mask]]
            )
            self._searches.append((WuManber(patterns), item, np.bincount(pattern)))

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words(texts, _ALPHANUMERIC_TABLE)
        word_ids = pc.index_in(words.all, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = word_ids.to_numpy()
        text_ids = group_indices(words.counts)
        is_hit = np.zeros(len(word_ids), bool)
        hit_texts = [text_ids[:0]]
        hit_items = [text_ids[:0]]
        for matcher, items, n_items in self._searches:
            start, pattern = matcher.search(word_ids)
            in_same_text = text_ids[start] == text_ids[start + matcher.length - 1]
            is_hit |= words.covered(start[in_same_text], matcher.length)
            text, pattern = _distinct_pairs(
                text_ids[start[in_same_text]], pattern[in_same_text]
            )
            hit_texts.append(np.repeat(text, n_items[pattern]))
            hit_items.append(
                items[concat_ranges(group_offsets(n_items)[pattern], n_items[pattern])]
            )
        text, item = _distinct_pairs(
            np.concatenate(hit_texts), np.concatenate(hit_items)
        )
        item_ids = self._item_ids.take(item).cast(texts.type)
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.starts[text_ids[hits]]).astype(np.int32)
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                positions, np.bincount(text_ids[hits], minlength=len(texts))
            ),
            "item_ids": to_list_array(
                item_ids, np.bincount(text, minlength=len(texts))
            ),
        }


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_chars: int = 4_000_000,
) -> DataFrame:
    """Scan ``text`` for benchmark overlap, adding ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``hit_words``
    holds the zero-based positions of words in any matched n-gram, and ``item_ids`` holds the ids of
    the matched items as sorted strings.

    All rows are kept, including duplicates. Null or empty text has no words in either input.
    Benchmark rows with the same id form one item, a null id becomes ``''``, and an empty benchmark
    matches nothing.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        index_chars: Maximum characters per broadcast index. Larger benchmarks take multiple passes.
    """
    result_col = get_unused_column_name(docs, "findings")
    scanned = _scan_documents(docs, result_col, benchmark, window_words, index_chars)
    findings = F.col(result_col)
    sorted_arrays = {
        field: F.sort_array(findings[field]) for field in ("hit_words", "item_ids")
    }
    return scanned.withColumns({"n_words": findings["n_words"], **sorted_arrays}).drop(
        result_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    index_chars: int = 4_000_000,
) -> DataFrame:
    """Drop rows with any benchmark match (see ``find_contamination``), preserving the schema."""
    result_col = get_unused_column_name(docs, "findings")
    scanned = _scan_documents(docs, result_col, benchmark, window_words, index_chars)
    return scanned.filter(F.size(F.col(result_col)["hit_words"]) == 0).drop(result_col)


def _scan_documents(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    index_chars: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def match_chunk(items: list[Row]) -> Column:
        index = LazyBroadcast(docs.sparkSession, BenchmarkIndex(items, window_words))
        return map_text_blocks(lambda texts: index.get().scan(texts), _FINDINGS_SCHEMA)

    def merge_findings(left: Column, right: Column) -> Column:
        arrays = (
            F.array_union(left[f], right[f]).alias(f) for f in ("hit_words", "item_ids")
        )
        return F.struct(left["n_words"].alias("n_words"), *arrays)

    items = benchmark.selectExpr(
        "coalesce(string(item_id), '')", "coalesce(string(text), '')"
    )
    return match_in_chunks(
        docs, output_col, items, index_chars, match_chunk, merge_findings
    )
