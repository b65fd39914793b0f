"""Text scoring with a class-based bigram model (Brown et al. 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

A text is tokenized into words, with A-Z lowercased, followed by one end-of-sequence (EOS) token.
EOS is also the context of the first word. Both factors use add-one (Laplace) smoothing.

Training word counts are exact, but the broadcast size is bounded:

* Classes are assigned to clustering units. Each frequent word is its own unit. Other words have too
  little context to be clustered individually, so they are hashed into suffix buckets, one unit per
  bucket. Out-of-vocabulary words use the same buckets.
* Only the counts of the most frequent words are broadcast. The rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import LazyBroadcast, settle, deduplicate_by_id
from loadbay.llm.word_classes import exchange_clustering
from loadbay.llm.words import (
    LOWER_CASE,
    Words,
    to_list_array,
    group_sums,
    pair_hashes,
    iter_text_blocks,
)
from loadbay.operators.joins import join_on

_ENDING_BYTES, _ENDING_BITS = 3, 10
_BLOCK_BYTES = 4 << 20


class Lexicon:
    """The most frequent words and their counts, by descending count, plus the unit ID mapping."""

    def __init__(
        self, words: pa.Array, counts: np.ndarray, clustered_words: int
    ) -> None:
        self.words, self.counts = words, counts
        self.n_single = min(clustered_words, len(words))
        self.end_unit = self.n_single + (1 << _ENDING_BITS)
        self.n_units = self.end_unit + 1

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the lexicon."""
        return np.append(self.counts, 0)[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]

    def units_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's clustering unit ID."""
        word_units = (
            pc.index_in(words, self.words[: self.n_single]).fill_null(-1).to_numpy()
        )
        _, offsets, data = words.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            words.offset : words.offset + len(words) + 1
        ]
        data = np.frombuffer(data, np.uint8)
        hashes = np.ones(len(words), np.uint64)
        for suffix_len in range(1, _ENDING_BYTES + 1):
            hashes = pair_hashes(
                hashes, data[np.maximum(bounds[1:] - suffix_len, bounds[:-1])]
            )
        suffix_units = self.n_single + (hashes >> np.uint64(64 - _ENDING_BITS)).astype(
            np.int64
        )
        return np.where(word_units >= 0, word_units, suffix_units)

    def steps(self, words: Words, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-word units to the previous and current unit of each token, including EOS."""
        tokens = np.insert(units, words.starts + words.counts, self.end_unit)
        return np.roll(tokens, 1), tokens


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        rare_words: ``word`` and count ``n`` of each training word that is not in the lexicon.
        classes: The class of each unit.
        transitions: Class-to-class transition probabilities.
        class_sizes: Per-class denominators that normalize a word's add-one count to
            P(word | class).
        n_texts, n_tokens, n_types: The number of training texts, tokens and distinct tokens.
    """

    lexicon: Lexicon
    rare_words: DataFrame
    classes: np.ndarray
    transitions: np.ndarray
    class_sizes: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document's full text. A null or blank text is scored as a single EOS token.

        Returns:
            One row per document (see ``deduplicate_by_id``), or no rows for empty input, with
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
            probability), ``perplexity`` and the baseline ``unigram_score`` (the log10 probability
            under a unigram model with add-one smoothing).
        """
        docs = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))
        score_batches = partial(
            _score_common_words,
            lexicon=LazyBroadcast(docs.sparkSession, self.lexicon),
            classes=self.classes,
            log_steps=np.log10(self.transitions / self.class_sizes),
            n_ends=self.n_texts,
        )
        fields = "n_tokens long, n_known long, log_counts double, log_steps double"
        partial_scores = settle(
            docs.mapInArrow(score_batches, f"doc_id long, {fields}, rare array<string>")
        )
        rare_tokens = partial_scores.select("doc_id", F.explode("rare").alias("word"))
        rare_counts = join_on(rare_tokens, self.rare_words, "word")
        # Sum in fixed point so that the score does not depend on row order.
        scaled_log_sum = F.sum(
            (F.log10(F.col("n") + 1) * 1e10 + 0.5).cast("long").cast("decimal(18)")
        )
        rare_counts = rare_counts.groupBy("doc_id").agg(
            F.count("*").alias("n_rare"),
            (scaled_log_sum.cast("double") / 1e10).alias("log_rare"),
        )

        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0))
        log_total = float(np.log10(self.n_tokens + self.n_types + 1))
        log_probability = log_counts + F.col("log_steps")
        return partial_scores.join(rare_counts, "doc_id", "left").select(
            "doc_id",
            n_tokens,
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            log_probability.alias("score"),
            F.pow(10, -log_probability / n_tokens).alias("perplexity"),
            (log_counts - n_tokens * log_total).alias("unigram_score"),
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    passes: int = 8,
    clustered_words: int = 4096,
    broadcast_words: int = 400_000,
) -> ClassModel:
    """Train word classes and their probabilities on all documents kept by ``deduplicate_by_id``.

    Empty input produces a model that treats every token as out of vocabulary.

    Args:
        passes: Number of clustering passes. Each pass may reassign up to half of the units.
        clustered_words: Number of most frequent words to cluster individually.
        broadcast_words: Maximum number of words whose counts are broadcast.
    """
    if not 1 <= n_classes <= 1 << _ENDING_BITS:
        raise ValueError(f"there must be between 1 and {1 << _ENDING_BITS} classes")
    texts = deduplicate_by_id(
        docs.select("doc_id", F.col("text").cast("string"))
    ).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, n long")
    vocabulary = settle(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

    # Bucket counts on a log scale so that a few hundred rows summarize any vocabulary.
    bucket = F.floor(8 * F.log2("n")).alias("grade")
    histogram = (
        vocabulary.groupBy(bucket).agg(F.count("*"), F.sum("n"), F.max("n")).collect()
    )
    n_texts = texts.count()
    n_words = n_occurrences = max_rare_count = 0
    for _, bucket_size, occurrences, max_count in sorted(histogram, reverse=True):
        n_words = n_words + bucket_size
        n_occurrences = n_occurrences + occurrences
        if n_words > broadcast_words:
            max_rare_count = max(max_rare_count, max_count)
    top_words = vocabulary.filter(F.col("n") > max_rare_count).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    lexicon = Lexicon(
        top_words["word"].combine_chunks(), top_words["n"].to_numpy(), clustered_words
    )
    broadcast_lexicon = LazyBroadcast(docs.sparkSession, lexicon)

    transitions = texts.mapInArrow(
        partial(_count_transitions, lexicon=broadcast_lexicon),
        "first int, second int, n long",
    )
    bigrams = transitions.groupBy("first", "second").agg(F.sum("n").alias("n"))
    classes, class_bigrams = exchange_clustering(
        bigrams, lexicon.n_units, n_classes, passes
    )

    # Reserve one count per suffix bucket for out-of-vocabulary words. EOS is counted like a word.
    unit_sizes = np.zeros(lexicon.n_units)
    unit_sizes[lexicon.n_single :] = 1
    unit_sizes[lexicon.end_unit] += n_texts
    partial_sizes = vocabulary.mapInArrow(
        partial(_compute_unit_sizes, lexicon=broadcast_lexicon), "unit long, size long"
    )
    for unit, size in partial_sizes.groupBy("unit").sum("size").collect():
        unit_sizes[unit] += size
    used_classes, classes = np.unique(classes, return_inverse=True)
    smoothed_counts = class_bigrams[np.ix_(used_classes, used_classes)] + 1
    return ClassModel(
        lexicon=lexicon,
        rare_words=vocabulary.filter(F.col("n") <= max_rare_count),
        classes=classes,
        transitions=smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True),
        class_sizes=np.bincount(classes, unit_sizes),
        n_texts=n_texts,
        n_tokens=n_occurrences + n_texts,
        n_types=n_words + (n_texts > 0),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        unique_words, ids = Words(block["text"], LOWER_CASE).encode()
        yield pa.record_batch({"word": unique_words, "n": np.bincount(ids)})


def _count_transitions(
    batches: Iterator[pa.RecordBatch], lexicon: LazyBroadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = Words(block["text"], LOWER_CASE)
        unique_words, ids = words.encode()
        first, second = lexicon.get().steps(
            words, lexicon.get().units_of(unique_words)[ids]
        )
        bigram_keys, counts = np.unique(first << 32 | second, return_counts=True)
        first, second = (
            units.astype(np.int32) for units in np.divmod(bigram_keys, 1 << 32)
        )
        yield pa.record_batch({"first": first, "second": second, "n": counts})


def _compute_unit_sizes(
    batches: Iterator[pa.RecordBatch], lexicon: LazyBroadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = lexicon.get().units_of(batch["word"])
        yield pa.record_batch({"unit": units, "size": batch["n"].to_numpy() + 1})


def _score_common_words(
    batches: Iterator[pa.RecordBatch],
    lexicon: LazyBroadcast,
    classes: np.ndarray,
    log_steps: np.ndarray,
    n_ends: int,
) -> Iterator[pa.RecordBatch]:
    """Score each text without its rare-word counts, and list the rare words for a later join."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = Words(block["text"], LOWER_CASE)
        unique_words, ids = words.encode()
        counts = lexicon.get().counts_of(unique_words)
        units = lexicon.get().units_of(unique_words)
        is_rare = (counts == 0)[ids]
        n_rare = group_sums(is_rare, words.counts)
        log_counts = group_sums(np.log10(counts + 1)[ids], words.counts) + np.log10(
            n_ends + 1
        )
        first, second = lexicon.get().steps(words, units[ids])
        transition_scores = log_steps[classes[first], classes[second]]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": words.counts - n_rare + (n_ends > 0),
                "log_counts": log_counts,
                "log_steps": group_sums(transition_scores, words.counts + 1),
                "rare": to_list_array(words.all.filter(is_rare), n_rare),
            }
        )
