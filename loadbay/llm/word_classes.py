"""Exchange clustering (Kneser and Ney 1993) for the class bigram model of Brown et al. (1992).

Each word is reassigned to the class that most increases the corpus likelihood. Neighbour lists stay
on the executors, which propose reassignments for one hash bucket of words at a time; only the class
assignments and class bigram counts are transferred. Simultaneous reassignments can conflict, so a
pass that lowers the likelihood is rejected and the next one reassigns fewer words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import settle
from loadbay.llm.words import flatten_list_array, group_indices

_WORDS_PER_TASK = 1024


def exchange_clustering(
    bigrams: DataFrame, n_words: int, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each word and the matrix of class bigram counts.

    Args:
        bigrams: Zero-based word ids ``first`` and ``second``, and their count ``n``.
    """
    directions = F.expr("""
        array(named_struct('word', first, 'neighbour', second, 'follows', true),
              named_struct('word', second, 'neighbour', first, 'follows', false))
        """)
    neighbour_lists = (
        bigrams.select("n", F.inline(directions))
        .repartition("word")
        .groupBy("word", "follows")
        .agg(F.collect_list(F.struct("neighbour", "n")).alias("pairs"))
        .groupBy("word")
        .agg(
            F.first(F.when(F.col("follows"), F.col("pairs")), True).alias("after"),
            F.first(F.when(~F.col("follows"), F.col("pairs")), True).alias("before"),
        )
    )
    fields = product(("after", "before"), ("neighbour", "n"))
    columns = [f"{side}.{field} AS {side}_{field}" for side, field in fields]
    contexts = settle(neighbour_lists.selectExpr("word", *columns)).coalesce(
        n_words // _WORDS_PER_TASK + 1
    )

    def compute_pair_counts(classes: np.ndarray) -> np.ndarray:
        count_pairs = partial(_count_class_pairs, classes=classes, n_classes=n_classes)
        successors = contexts.select("word", "after_neighbour", "after_n")
        partial_counts = successors.mapInArrow(
            count_pairs, "pairs array<double>"
        ).collect()
        return np.array(partial_counts).reshape(-1, n_classes, n_classes).sum(axis=0)

    classes = np.arange(n_words) % n_classes
    pairs, n_buckets = compute_pair_counts(classes), 2
    for iteration in range(passes):
        active_words = contexts.filter(
            F.pmod(F.xxhash64("word"), F.lit(n_buckets)) == iteration % n_buckets
        )
        propose = partial(_find_best_classes, classes=classes, pairs=pairs)
        proposed_classes = classes.copy()
        for word, best_class in active_words.mapInArrow(
            propose, "word int, best long"
        ).collect():
            proposed_classes[word] = best_class
        proposed_pairs = compute_pair_counts(proposed_classes)
        if log_likelihood(proposed_pairs) >= log_likelihood(pairs):
            classes, pairs = proposed_classes, proposed_pairs
        else:
            n_buckets *= 2
    return classes, pairs


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return (
        _n_log_n(pairs).sum()
        - _n_log_n(pairs.sum(0)).sum()
        - _n_log_n(pairs.sum(1)).sum()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_neighbours_by_class(
    batch: pa.RecordBatch, side: str, classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-class neighbour counts on ``side``, and its self-bigram count."""
    neighbours, lengths = flatten_list_array(batch[f"{side}_neighbour"])
    counts = flatten_list_array(batch[f"{side}_n"])[0]
    row = group_indices(lengths)
    class_counts = np.bincount(
        row * n_classes + classes[neighbours], counts, len(batch) * n_classes
    )
    is_self = neighbours == batch["word"].to_numpy()[row]
    return class_counts.reshape(-1, n_classes), np.bincount(
        row[is_self], counts[is_self], len(batch)
    )


def _count_class_pairs(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros((n_classes, n_classes))
    for batch in batches:
        after, _ = _count_neighbours_by_class(batch, "after", classes, n_classes)
        np.add.at(pairs, classes[batch["word"].to_numpy()], after)
    yield pa.record_batch({"pairs": [pairs.ravel()]})


def _find_best_classes(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        after, self_counts = _count_neighbours_by_class(
            batch, "after", classes, len(pairs)
        )
        before, _ = _count_neighbours_by_class(batch, "before", classes, len(pairs))
        current_classes = classes[batch["word"].to_numpy()]
        best_classes = map(
            partial(_find_best_class, pairs),
            current_classes,
            after,
            before,
            self_counts,
        )
        yield pa.record_batch(
            {"word": batch["word"], "best": pa.array(best_classes, pa.int64())}
        )


def _find_best_class(
    pairs: np.ndarray, own: int, after: np.ndarray, before: np.ndarray, doubled: float
) -> int:
    """Subtract a word's counts from ``pairs`` and return the class that maximizes likelihood."""
    is_current = np.arange(len(pairs)) == own
    after = after - doubled * is_current
    before = before - doubled * is_current
    base_counts = (
        pairs
        - np.outer(is_current, after + doubled * is_current)
        - np.outer(before, is_current)
    )

    baseline = _n_log_n(base_counts)
    pair_gains = (
        _n_log_n(base_counts + after)
        - baseline
        + (_n_log_n(base_counts.T + before) - baseline.T)
    )
    diagonal_gains = (
        _n_log_n(base_counts.diagonal() + after + before + doubled)
        - baseline.diagonal()
    )
    np.fill_diagonal(pair_gains, diagonal_gains)
    class_gains = pair_gains.sum(axis=1)
    for totals, added in (
        (base_counts.sum(axis=1) + before, after),
        (base_counts.sum(axis=0) + after, before),
    ):
        class_gains -= _n_log_n(totals + added.sum() + doubled) - _n_log_n(totals)
    return int(
        class_gains.argmax() if class_gains.max() > class_gains[own] + 1e-6 else own
    )
