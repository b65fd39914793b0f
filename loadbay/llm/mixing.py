"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is the queue's cumulative word count through that document, divided by the source's
target. Sorting by finish time interleaves the sources so that the intended proportions hold
throughout the mixture as well as overall. The mixture is truncated at the word budget.

Only IDs and sizes are sorted. A large source spans many tasks, and there may be any number of
sources.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.llm.corpus import join_by_id, settle, deduplicate_by_id
from loadbay.llm.words import WORD
from loadbay.operators.joins import join_on

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    Attributes:
        docs: The deduplicated input documents.
        sizes: Per-document ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``.
        schedule: One row per sampled occurrence of a document: ``doc_id``, ``size``, ``epoch``
            (zero-based), ``finish_time`` and ``position`` (its word offset in the mixture).
    """

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, each document's sampled word count across all epochs."""
        sampled_words = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken")
        )
        return self.sizes.join(sampled_words, "doc_id", "left").fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return one document row per sampled occurrence, with ``epoch`` and ``position`` added.

        Existing columns with those names are replaced.
        """
        samples = self.schedule.select("doc_id", "epoch", "position")
        return join_by_id(self.docs.drop("epoch", "position"), samples)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    source: str = "source",
    seed: int = 0,
) -> Mixture:
    """Plan a mixture with a budget of ``budget_share`` times the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed by weight. Documents are never split, so a source
    can miss its target by about one document. For a given input and seed, the result is
    deterministic regardless of partitioning, since ties in finish time are broken by epoch and ID.

    Input is deduplicated with ``deduplicate_by_id``. Documents with null or blank text have size 0
    and are never sampled. Documents with a null source form one source, which sorts last. Sources
    missing from a weight mapping have weight 0. Empty input produces an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget of at least 0, and at least one epoch"
        )
    docs = deduplicate_by_id(docs)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    source_name = F.col(quoted(source)).cast("string")
    sizes = settle(
        docs.select("doc_id", source_name.alias("source"), word_count.alias("size"))
    )

    source_order = [F.isnull("source"), F.col("source")]
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_exclusive_prefix_sums(
        sources, source_order, rank=F.lit(1), offset=F.col("source_size")
    )
    sources = settle(sources.withColumn("weight", _get_source_weight(weights)))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = sources.withColumn(
        "target", _compute_target_words(sources, budget, max_epochs)
    )

    queue_order = [*source_order, F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    queued = _with_exclusive_prefix_sums(sizes, queue_order, before=F.col("size"))
    queued = settle(
        join_on(queued, targets.drop("rank", "weight"), "source", null_safe=True)
    )
    words_served = F.expr("epoch * source_size + before - offset + size")
    candidates = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select(
            "doc_id",
            "size",
            "epoch",
            (words_served / F.col("target")).alias("finish_time"),
        )
    )
    schedule_order = [F.col(name) for name in ("finish_time", "epoch", "doc_id")]
    schedule = _with_exclusive_prefix_sums(
        candidates, schedule_order, position=F.col("size")
    )
    return Mixture(
        docs,
        queued.select("doc_id", "source", "size", "source_size", "target"),
        schedule.filter(F.col("position") + F.col("size") <= budget),
    )


def _get_source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit(list(map(float, weights)))[
            (F.col("rank") % len(weights)).cast("int")
        ]
    named_weights = {
        name: weight for name, weight in weights.items() if name is not None
    }
    weight_map = F.from_json(F.lit(json.dumps(named_weights)), "map<string, double>")
    fallback_weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        0.0
    )
    return F.coalesce(F.try_element_at(weight_map, "source"), fallback_weight)


def _compute_target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    capacity = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(capacity, weight * scale)
        scale = next_scale


def _with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``value_cols``, under the total order ``order_by``.

    Rows are range-partitioned and materialized to fix the sampled partition boundaries. Each
    partition is then summed independently and offset by the totals of the preceding partitions.
    Only those totals are collected to the driver.
    """
    partitioned = settle(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    sums = partitioned.groupBy("slice").agg(
        *(F.sum(col).alias(name) for name, col in value_cols.items())
    )
    totals = {row["slice"]: row for row in sums.collect()}
    partition_ids = range(max(totals, default=0))
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_prefix_sum(name: str) -> Column:
        offsets = accumulate(
            (totals[i][name] if i in totals else 0 for i in partition_ids), initial=0
        )
        offset = F.get(
            F.from_json(F.lit(json.dumps(list(offsets))), "array<long>"), "slice"
        )
        return offset + F.sum(value_cols[name]).over(window) - value_cols[name]

    return partitioned.withColumns(
        {name: build_prefix_sum(name) for name in value_cols}
    ).drop("slice")
