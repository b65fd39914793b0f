"""Tokenisation and sliding windows over blocks of texts, using flat arrays within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a word as tokenised by ``Words``: anything between ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Translation table that lowercases only A-Z.
LOWER_CASE = bytes(range(256)).lower()
BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words of a batch of texts as one flat array. Null texts are treated as empty.

    Args:
        translation: An ASCII-to-ASCII table for ``bytes.translate``, applied before splitting.

    Attributes:
        all: Every word, in order.
        counts: The number of words in each text.
        starts: The start offset of each text in ``all``.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None) -> None:
        texts = pa.concat_arrays([texts.fill_null("")])
        if translation:
            _, offsets, data = texts.buffers()
            data = pa.py_buffer(data.to_pybytes().translate(translation))
            texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, data])
        texts = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        bounds = word_lists.offsets.to_numpy().astype(np.int64)
        self.all = word_lists.flatten()
        self.counts = np.diff(bounds)
        self.starts = bounds[:-1]

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.all.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self, n_hashes: int = 1) -> list[np.ndarray]:
        """Return one or two independent 64-bit hashes per word, deterministic across tasks."""
        vocabulary, ids = self.encode()
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8"
        )
        return [digests[i::2][ids] for i in range(n_hashes)]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset in ``all`` of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return group_indices(window_counts), concat_ranges(self.starts, window_counts)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any of the windows that begin at ``starts``."""
        size = len(self.all) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + width, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with about ``block_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        for block_slice in _block_slices(batch["text"], block_bytes):
            yield batch[block_slice]
    # Python workers are reused across tasks and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def map_text_blocks(
    function: Callable[[pa.Array], dict], fields: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``function`` to blocks of the ``text`` column, returning a struct of ``fields``."""

    @F.arrow_udf(f"struct<{fields}>")
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in _block_slices(texts, block_bytes):
                yield pa.record_batch(function(texts[block_slice])).to_struct_array()

    return apply_to_blocks(F.col("text").cast("string"))


def _block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    starts = group_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    )
    boundaries = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    return [
        slice(a, b) for a, b in pairwise([0, *boundaries.tolist(), len(texts)]) if a < b
    ]


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset, given the sizes of contiguous groups."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges of length ``counts[i]`` that begin at ``starts[i]``."""
    return np.repeat(starts - group_offsets(counts), counts) + np.arange(counts.sum())


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each contiguous group of values. Empty groups sum to zero."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(counts), *values.shape[1:]), dtype)
    sums[counts > 0] = np.add.reduceat(
        values, group_offsets(counts)[counts > 0], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per contiguous group of values."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list lengths. Null lists are treated as empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lists.value_lengths().fill_null(0).to_numpy()


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining windows of doubling width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = first * _INCREMENT
    mixed += second
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Map values to dense zero-based ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Map pairs of dense ids to new dense ids: collision-free, but valid only within the block."""
    return dense_ids(first << 32 | second)
