"""Document quality filters based on per-host line document frequency.

Menus, footers and notices recur across a host's documents. These boilerplate lines are removed, and
documents that are mostly boilerplate, too short or too repetitive are rejected.

The text is scanned once, and only line hashes are shuffled. Counts are aggregated by host and line,
so a large host is spread across all tasks instead of causing skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.llm.corpus import (
    join_by_id,
    settle,
    deduplicate_by_id,
    get_unused_column_name,
)
from loadbay.llm.expressions import let
from loadbay.llm.words import (
    Words,
    to_list_array,
    group_sums,
    map_text_blocks,
    group_indices,
    pair_hashes,
    pair_ids,
    concat_ranges,
    rolling_reduce,
)
from loadbay.operators.joins import join_on

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WORDS = 3
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    Attributes:
        line_documents: A line is boilerplate if it occurs in more than this many of the host's
            documents and also exceeds ``line_percent``.
        line_percent: Percentage of the host's documents that a boilerplate line must exceed.
        removed_percent: Maximum percentage of a document's words that may be boilerplate.
        fewest_words: Minimum word count to pass the base checks.
        repeat_percent: Maximum percentage of words in repeated trigrams to pass the base checks.
    """

    line_documents: int = 10
    line_percent: float = 1
    removed_percent: float = 50
    fewest_words: int = 50
    repeat_percent: float = 50


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute each document's quality metrics, boilerplate lines and pass/fail result.

    Lines are compared after lowercasing and normalising digits and whitespace. Exact duplicates
    count as one document, so duplication alone does not make a text boilerplate. Documents with a
    null host form one group. A value equal to a threshold passes. Null or blank text has zero
    counts and fails.

    Returns:
        One row per document (see ``deduplicate_by_id``), or no rows for empty input: ``doc_id``,
        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
        an earlier line), ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
        ``kept``, ``removed_lines`` (zero-based line numbers) and ``n_removed_words``.
    """
    required_cols = dict.fromkeys(["doc_id", "text", host])
    return _compute_quality_results(
        deduplicate_by_id(docs.select(*map(quoted, required_cols))), host, limits
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return documents that pass ``evaluate_quality``, with all columns and no boilerplate."""
    docs = deduplicate_by_id(docs)
    removed_col = get_unused_column_name(docs, "removed_lines")
    accepted = _compute_quality_results(docs, host, limits).filter("kept")
    joined = join_by_id(
        docs, accepted.select("doc_id", F.col("removed_lines").alias(removed_col))
    )

    def remove_boilerplate(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_col)
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    cleaned_text = let(F.split("text", "\n"), remove_boilerplate)
    text = F.when(F.size(removed_col) > 0, cleaned_text).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*map(quoted, docs.columns))


def _compute_quality_results(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fields = [f"{name} long" for name in metric_cols]
    fields.append("lines array<struct<number int, line long, words long>>")
    metrics = docs.select(
        "doc_id",
        F.xxhash64(quoted(host)).alias("host"),
        F.xxhash64("text").alias("content"),
        map_text_blocks(_compute_text_metrics, ", ".join(fields)).alias("measures"),
    )
    metrics = settle(metrics.select("doc_id", "host", "content", "measures.*"))

    lines = metrics.select("doc_id", "host", "content", F.inline("lines"))
    host_counts = metrics.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    doc_freq = F.col("documents")
    boilerplate = join_on(
        line_counts.filter(doc_freq > limits.line_documents), host_counts, "host"
    )
    boilerplate = boilerplate.filter(
        100 * doc_freq > limits.line_percent * F.col("host_documents")
    )
    removals = (
        join_on(
            lines,
            settle(boilerplate.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("words").alias("lost"),
        )
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("lost", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    base_failed = (n_words < limits.fewest_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > limits.removed_percent * n_words
    return metrics.join(removals, "doc_id", "left").select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        F.coalesce("numbers", F.array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
    )


def _compute_text_metrics(texts: pa.Array) -> dict:
    texts = texts.fill_null("")
    words = Words(texts)
    doc_idx, starts = words.windows(_REPEAT_WORDS)
    ngram_ids = pair_ids(
        doc_idx, rolling_reduce(words.encode()[1], _REPEAT_WORDS, pair_ids)[starts]
    )
    is_repeated = words.covered(
        starts[np.bincount(ngram_ids)[ngram_ids] > 1], _REPEAT_WORDS
    )
    word_lengths = pc.utf8_length(words.all).to_numpy().astype(np.int64)
    n_dup_lines, lines = _compute_line_metrics(texts)
    return {
        "n_words": words.counts,
        "word_chars": group_sums(word_lengths, words.counts),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": group_sums(is_repeated, words.counts),
        "lines": lines,
    }


def _compute_line_metrics(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return the duplicate count and normalised hashes of each text's non-blank lines."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    n_lines = split.value_lengths().to_numpy()
    words = Words(pc.utf8_lower(lines), _DIGITS_AS_ZERO)
    positional_hashes = pair_hashes(
        words.hashes()[0], concat_ranges(0, words.counts).view(np.uint64)
    )
    line_fields = {
        "number": concat_ranges(0, n_lines).astype(np.int32),
        "line": group_sums(positional_hashes, words.counts).view(np.int64),
        "words": words.counts,
    }
    has_word = words.counts > 0
    n_nonblank = group_sums(has_word, n_lines)
    line_keys = (
        group_indices(n_lines) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    n_distinct = np.bincount(np.unique(line_keys[has_word]) >> 32, minlength=len(texts))
    line_structs = pa.record_batch(line_fields).to_struct_array().filter(has_word)
    return n_nonblank - n_distinct, to_list_array(line_structs, n_nonblank)
