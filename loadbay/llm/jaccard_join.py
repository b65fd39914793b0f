"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Identical texts are deduplicated, so exact duplicates add no further cost.
2. Each set is partitioned into segments whose signatures form an inverted index (see ``segments``).
3. Each set skips as many probes as it safely can, starting with the longest posting lists. This
   prevents boilerplate, which fills a few segments of many documents, from generating candidates.
4. Candidate pairs from the remaining probes are verified exactly (see ``verification``).

Hashes are used only for candidate generation, and posting lists are never truncated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.llm.corpus import (
    join_by_id,
    settle,
    materialize_and_clean_up,
    deduplicate_by_id,
)
from loadbay.llm.repeats import find_duplicate_entries
from loadbay.llm.segments import SegmentScheme
from loadbay.llm.verification import Candidates
from loadbay.llm.words import map_text_blocks
from loadbay.operators.joins import join_on, lookup, referenced_rows


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= ``threshold``.

    A document's shingle set is its distinct sequences of ``shingle_words`` consecutive words, with
    A-Z lowercased. A text with fewer words is a single shingle. Null or blank text has an empty set
    and matches nothing.

    Args:
        tile_shingles: Number of shingles a task compares at a time. Does not affect the result.

    Returns:
        One row per document (see ``deduplicate_by_id``; no rows for empty input): ``doc_id``,
        ``n_shingles`` and ``component_id``, the minimum id in its component.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _compute_components(
        docs, SegmentScheme(shingle_words, threshold), tile_shingles
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Keep the full row with the lowest id in each component of ``find_similarity_components``."""
    docs = deduplicate_by_id(docs)
    components = _compute_components(
        docs, SegmentScheme(shingle_words, threshold), tile_shingles
    )
    representative_ids = components.filter("doc_id = component_id").select("doc_id")
    return join_by_id(docs, representative_ids, "left_semi").select(
        *map(quoted, docs.columns)
    )


def find_similar_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct texts: the edges behind ``find_similarity_components``.

    The edge count is roughly quadratic in the size of a near-duplicate cluster, so prefer the
    components when they are sufficient.

    Returns:
        A DataFrame of edges (``a``, the larger id ``b`` and ``similarity``), and one mapping each
        ``doc_id`` to ``original``, the minimum id with the same text, which represents it in edges.
    """
    docs = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))
    scheme = SegmentScheme(shingle_words, threshold)
    stats = compute_set_stats(docs, scheme)
    edges = Candidates(
        build_candidate_cells(docs, stats, scheme), docs, scheme, tile_shingles
    ).all_links()
    return edges, stats.select("doc_id", "original")


def _compute_components(
    docs: DataFrame, scheme: SegmentScheme, tile_shingles: int
) -> DataFrame:
    texts = docs.select("doc_id", F.col("text").cast("string"))

    def assign_components() -> DataFrame:
        stats = compute_set_stats(texts, scheme)
        members = build_candidate_cells(texts, stats, scheme)
        components = Candidates(members, texts, scheme, tile_shingles).components()
        labeled_docs = lookup(stats, components, {"original": "doc_id"})
        empty_doc_id = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        component_id = F.coalesce(empty_doc_id, "component", "original")
        return labeled_docs.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )

    return materialize_and_clean_up(docs.sparkSession, assign_components)


def compute_set_stats(docs: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Compute each document's set size, probe budgets and ``original`` (min id with its text)."""
    schema = "n_shingles long, spare_probes array<long>, second_probes array<long>"
    stats_col = map_text_blocks(scheme.measure, schema)
    digest = F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    stats = docs.select("doc_id", digest.alias("digest"), stats_col.alias("set"))
    stats = settle(stats.select("doc_id", "digest", "set.*"))
    canonical_ids = stats.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return settle(join_on(stats, canonical_ids, "digest").drop("digest"))


def build_candidate_cells(
    docs: DataFrame, stats: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Group the documents on both sides of the selected probes into cells for ``verification``.

    Near duplicates share dozens of posting lists. Lists with the same minimum ``doc_id`` form one
    cell, so each text is shuffled once per cell instead of once per list.
    """
    canonical = stats.filter("doc_id = original AND n_shingles > 0").drop("original")
    postings = _find_shared_postings(docs, canonical, scheme)
    probes = settle(_select_cheapest_probes(postings, canonical))
    index = postings.filter("bands_down = 0").select(*probes.columns)
    matched_postings = referenced_rows(index, probes, ["signature", "deletion"])

    list_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(signature, deletion), 64)))")
    roles = probes.withColumns({"probes": list_bit, "listed": F.lit(0)}).unionByName(
        matched_postings.withColumns({"probes": F.lit(0), "listed": list_bit})
    )
    masks = (F.bit_or(name).alias(name) for name in ("probes", "listed"))
    members = roles.groupBy("cell", "doc_id").agg(*masks)
    return settle(join_by_id(members, canonical.select("doc_id", "n_shingles")))


def _find_shared_postings(
    docs: DataFrame, canonical: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return postings for signatures shared by multiple sets, with both posting list lengths.

    The vast majority of signatures are unique, so they yield no candidates and add no probe cost.
    """
    columns = {
        "signature": "long",
        "bands_down": "byte",
        "segment": "int",
        "deletion": "boolean",
    }
    shared = find_duplicate_entries(
        join_by_id(docs, canonical, "left_semi"),
        scheme.signatures,
        columns=columns,
        keys=["signature"],
        returned=list(columns),
        expected=canonical.agg(F.sum("n_shingles")).first()[0] or 0,
    )
    postings = settle(shared.select("doc_id", F.inline(F.arrays_zip(*columns))))
    signature_stats = (
        postings.filter("bands_down = 0")
        .groupBy("signature")
        .agg(
            F.count_if(~F.col("deletion")).alias("n_whole"),
            F.count_if("deletion").alias("n_shortened"),
            F.min("doc_id").alias("cell"),
        )
    )
    return settle(join_on(postings, signature_stats, "signature"))


def _select_cheapest_probes(postings: DataFrame, canonical: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe, keyed by ``signature`` and ``deletion``.

    A probe's cost is the number of other sets in its posting lists. Costs are cumulative within a
    segment, so the second probe is always pruned before the first.
    """

    def make_probe(probe: int, deletion: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(probe).alias("probe"),
            F.lit(deletion).alias("deletion"),
            cost.alias("others"),
        )

    def get_band_value(name: str) -> Column:
        return F.get(name, F.col("bands_down").cast("int"))

    n_whole = F.col("n_whole")
    n_self = (F.col("bands_down") == 0).cast("int")
    whole_probes = F.array(
        make_probe(1, False, n_whole - n_self),
        make_probe(2, True, F.col("n_shortened")),
    )
    probes = F.when(
        F.col("deletion"), F.array(make_probe(2, False, n_whole))
    ).otherwise(whole_probes)
    keys = ["doc_id", "bands_down"]
    cumulative_window = Window.partitionBy(*keys, "segment").orderBy("probe")
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("cost"), F.desc("probe"), "segment"
    )
    return (
        join_by_id(postings, canonical)
        .select(
            *keys,
            "segment",
            "signature",
            "cell",
            *canonical.columns[2:],
            F.inline(probes),
        )
        .filter(
            (F.col("probe") == 1) | (F.col("segment") < get_band_value("second_probes"))
        )
        .withColumn("spare", get_band_value("spare_probes"))
        .withColumn("cost", F.sum("others").over(cumulative_window))
        .filter("cost > 0")
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter("rank > spare AND others > 0")
        .select("cell", "doc_id", "signature", "deletion")
    )
