"""Signatures for a Jaccard join by the pigeonhole principle (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most ``h`` shingles, where ``h`` depends on their sizes. Sets are
grouped into bands by size, and each band hash-partitions shingles into its own number of segments.
To find matches of equal or smaller size, a set has up to two probes per segment:

* an exact probe finds sets with an identical subset in that segment;
* a deletion probe finds sets whose subset has one extra or missing shingle, using one-deletion
  neighbourhoods. It can only be used together with the exact probe.

Each probe that misses a set implies one more differing shingle, so any ``h + 1`` probes find all
matches. The join selects which probes to use, since it knows their cost.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.llm.words import (
    LOWER_CASE,
    Words,
    to_list_array,
    group_sums,
    group_indices,
    pair_hashes,
    pair_ids,
    concat_ranges,
    rolling_reduce,
    group_offsets,
)

# Maximum set size in each band. The bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique(np.floor(1.5 ** np.arange(56)).astype(np.int64))
# A deletion neighbourhood costs one signature per shingle, so they are limited to the first tenth
# of a band's segments, with a minimum of eight.
_DELETION_SHARE, _FEWEST_DELETION_SEGMENTS = 10, 8


class SegmentScheme:
    """Shingling and signature generation for a given Jaccard similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self._width = shingle_words
        self._above, self._below = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def are_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each Jaccard similarity meets the threshold, using exact arithmetic."""
        return self._below * intersection_sizes >= self._above * union_sizes

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that matches a set of ``size`` with the given overlap."""
        scaled_overlap = overlap * (self._below + self._above)
        return F.call_function("div", scaled_overlap, F.lit(self._above)) - size

    def shingle_hashes(self, texts: pa.Array) -> dict:
        """Return each text's shingle set as a list of hashes."""
        shingles, sizes = self._hashed_sets(texts)
        return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets as collision-free IDs, and the size of each set."""
        words = Words(texts, LOWER_CASE)
        return self._sets(words, words.encode()[1] + 1, pair_ids)

    def measure(self, texts: pa.Array) -> dict:
        """Return each set's size and probe counts for its own band and each lower band it searches.

        ``spare_probes`` is the number of probes that can be skipped, and ``second_probes`` is the
        number of segments that support a deletion probe.
        """
        _, sizes = self._hashed_sets(texts)
        doc_idx, _, upper_bounds = self._bands(sizes)
        combined_sizes = sizes[doc_idx] + np.minimum(sizes[doc_idx], upper_bounds)
        max_distance = (
            combined_sizes * (self._below - self._above) // (self._below + self._above)
        )
        exact_probes, deletion_probes = self._segment_counts(upper_bounds)
        n_bands = np.bincount(doc_idx, minlength=len(sizes))
        return {
            "n_shingles": sizes,
            "spare_probes": to_list_array(
                exact_probes + deletion_probes - (max_distance + 1), n_bands
            ),
            "second_probes": to_list_array(deletion_probes, n_bands),
        }

    def signatures(self, block: pa.RecordBatch) -> dict:
        """Generate each set's exact and one-deletion signatures for every band it searches.

        A signature is a sum of shingle hashes, so a deletion is a subtraction. ``bands_down`` is 0
        in the set's own band, which is the only band where it is also indexed.
        """
        shingles, sizes = self._hashed_sets(block["text"])
        doc_idx, band_offsets, upper_bounds = self._bands(sizes)
        n_segments, n_with_deletions = self._segment_counts(upper_bounds)

        query_idx = group_indices(sizes[doc_idx])
        shingles = shingles[
            concat_ranges(group_offsets(sizes)[doc_idx], sizes[doc_idx])
        ]
        segment = (shingles >> np.uint64(34)).astype(np.int64) * n_segments[
            query_idx
        ] >> 30
        subset_idx = group_offsets(n_segments)[query_idx] + segment
        subset_query = group_indices(n_segments)
        subset_segment = concat_ranges(0, n_segments)
        exact_sigs = pair_hashes(
            upper_bounds[subset_query].view(np.uint64), subset_segment.view(np.uint64)
        )
        exact_sigs += group_sums(
            shingles, np.bincount(subset_idx, minlength=len(exact_sigs))
        )

        deletion_idx = np.flatnonzero(segment < n_with_deletions[query_idx])
        deletion_sigs = exact_sigs[subset_idx[deletion_idx]] - shingles[deletion_idx]
        sig_subset = np.append(np.arange(len(exact_sigs)), subset_idx[deletion_idx])
        sig_query = subset_query[sig_subset]
        return {
            "doc_id": block["doc_id"].take(doc_idx[sig_query]),
            "signature": np.append(exact_sigs, deletion_sigs).view(np.int64),
            "bands_down": band_offsets.astype(np.int8)[sig_query],
            "segment": subset_segment.astype(np.int32)[sig_subset],
            "deletion": np.arange(len(sig_subset)) >= len(exact_sigs),
        }

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return set index, offset and upper bound for each band that can hold smaller matches."""
        own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * self._above // self._below)
        )
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        doc_idx = group_indices(n_bands)
        band_offsets = concat_ranges(0, n_bands)
        return (
            doc_idx,
            band_offsets,
            _BAND_UPPER_BOUNDS[own_band[doc_idx] - band_offsets],
        )

    def _segment_counts(
        self, upper_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's segment count and how many segments have deletion neighbourhoods."""
        n_segments = upper_bounds * (self._below - self._above) // self._above + 1
        deletion_limit = np.maximum(
            n_segments // _DELETION_SHARE, _FEWEST_DELETION_SEGMENTS
        )
        return n_segments, np.minimum(n_segments, deletion_limit)

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, LOWER_CASE)
        return self._sets(words, words.hashes()[0], pair_hashes)

    def _sets(
        self, words: Words, values: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted shingle sets and their sizes, zero-padding texts shorter than a shingle."""
        lengths = np.where(words.counts > 0, np.maximum(words.counts, self._width), 0)
        padded = np.insert(values, np.repeat(words.starts, lengths - words.counts), 0)
        counts = np.maximum(lengths - self._width + 1, 0)
        shingles = rolling_reduce(padded, self._width, combine)[
            concat_ranges(group_offsets(lengths), counts)
        ]
        starts = group_offsets(counts)
        for start, count in zip(starts.tolist(), counts.tolist()):
            shingles[start : start + count].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[starts[counts > 0]] = True
        return shingles[is_first], group_sums(is_first, counts)
