"""Linear-time pruning of candidates that overlap many others but miss the similarity threshold.

Pages generated from one template all collide in the index, and comparing them pairwise would take
quadratic time. However, documents in different components can only share cross-component shingles.
The number of these in a set gives an upper bound on the size of any matching set, called its reach.
An edge between two sets requires the size of each to be within the reach of the other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.corpus import join_by_id, settle
from loadbay.llm.segments import SegmentScheme
from loadbay.llm.words import map_text_blocks
from loadbay.operators.joins import join_on


def filter_cross_component_candidates(
    members: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return the members that may match another component in their cell, with no false negatives.

    Args:
        members: One row per ``cell`` and ``doc_id``, with ``n_shingles`` and ``component``.
        texts: Documents with ``doc_id`` and ``text`` columns.
    """
    max_match_size = scheme.largest_partner(F.col("n_shingles"), F.col("n_crossing"))
    candidates = join_by_id(
        members, _count_cross_component_shingles(members, texts, scheme)
    )
    candidates = settle(candidates.withColumn("reach", max_match_size))

    # Aggregate to one row per cell and set size, regardless of how many documents the cell has.
    size_bounds = candidates.selectExpr("cell", "n_shingles AS size", "reach AS offer")
    lookups = candidates.selectExpr("cell", "reach AS size", "NULL AS offer")
    sizes = (
        size_bounds.union(lookups)
        .groupBy("cell", "size")
        .agg(F.max("offer").alias("offer"))
    )
    size_window = Window.partitionBy("cell").orderBy("size")
    running_max = sizes.withColumn("offer", F.max("offer").over(size_window))
    joined = join_on(candidates, running_max, {"cell": "cell", "reach": "size"})
    return joined.filter("offer >= n_shingles").select(members.columns)


def _count_cross_component_shingles(
    members: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Count each document's shingles that also occur in another component, omitting zero counts."""
    docs = join_by_id(texts, members.select("doc_id", "component").distinct())
    shingles = map_text_blocks(scheme.shingle_hashes, "shingles array<long>")[
        "shingles"
    ]
    exploded = docs.select("doc_id", "component", F.explode(shingles).alias("shingle"))
    is_shared = (F.min("component") != F.max("component")).alias("crosses")
    shared = settle(
        exploded.groupBy("shingle").agg(is_shared).filter("crosses").select("shingle")
    )
    matched = join_on(exploded, shared, "shingle", "left_semi")
    return matched.groupBy("doc_id").agg(F.count("*").alias("n_crossing"))
