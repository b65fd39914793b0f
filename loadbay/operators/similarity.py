"""Set similarity join using MinHash LSH to avoid comparing all pairs.

Sets that share a MinHash band become candidate pairs, which are then verified exactly. Three
optimizations handle data skew without reducing recall:

* Frequent tokens, such as those of a large city, produce oversized buckets. These are split further
  by their members' rarest tokens (prefix filtering, Chaudhuri et al., ICDE 2006).
* A bucket that stays oversized because its members really are similar is compared in tiles
  distributed across many tasks.
* A 64-bit fingerprint of each set prunes most false positives before they are shuffled (bitmap
  filtering, Sandes et al., Information Systems 2020).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import jaccard
from loadbay.operators.joins import join_on, lookup, referenced_rows
from loadbay.operators.tables import project
from loadbay.session import shuffle_partitions
from loadbay.sources.scratch import materialize

_HASHES_PER_BAND = 5


def similar_pairs(
    sets: DataFrame, threshold: float, miss_rate: float = 0.01, crowd: int = 64
) -> DataFrame:
    """Return pairs ``id_a < id_b`` whose exact Jaccard ``similarity`` is at least the threshold.

    Args:
        sets: DataFrame with a unique ``id`` and ``tokens``, a non-empty array of distinct values.
            Integer tokens are much faster than strings.
        miss_rate: False negative rate for pairs exactly at the threshold. It drops quickly as
            similarity increases.
        crowd: Size above which a bucket is split. Affects performance but not the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    sets = materialize(sets.select("id", "tokens"))
    members = materialize(
        _assign_lsh_buckets(sets, _bands_needed(threshold, miss_rate))
    )
    collisions = materialize(_with_bucket_size(members))

    buckets = collisions.filter(F.col("size") <= crowd)
    oversized = collisions.filter(F.col("size") > crowd).drop("size")
    if not oversized.isEmpty():
        sub_buckets = materialize(
            _split_buckets_by_rare_tokens(oversized, sets, threshold)
        )
        buckets = buckets.unionByName(_with_bucket_size(sub_buckets))

    pairs = _generate_candidate_pairs(buckets, threshold, crowd).distinct()
    for side in ("a", "b"):
        pairs = join_on(pairs, sets.toDF(f"id_{side}", f"tokens_{side}"), f"id_{side}")
    scored = project(pairs, "id_a", "id_b", similarity=jaccard("tokens_a", "tokens_b"))
    return scored.filter(F.col("similarity") >= threshold)


def _bands_needed(threshold: float, miss_rate: float) -> int:
    band_miss_rate = 1 - threshold**_HASHES_PER_BAND
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def _assign_lsh_buckets(sets: DataFrame, bands: int) -> DataFrame:
    """Return one row per set and band, with the set's length, fingerprint and LSH ``bucket``."""
    # Hashing is CPU-intensive relative to the input size, so use all shuffle partitions.
    repartitioned = sets.repartition(shuffle_partitions(sets.sparkSession), "id")
    tokens = project(repartitioned, "id", token=F.explode("tokens"))
    hashed = project(tokens, "id", code=F.xxhash64("token"))
    seeds = [
        range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        for band in range(bands)
    ]
    minhash_exprs = [
        ", ".join(f"min(xxhash64(code ^ {seed}))" for seed in band) for band in seeds
    ]
    signatures = hashed.groupBy("id").agg(
        F.count("*").alias("length"),
        F.expr("bit_xor(shiftleft(1L, int(code & 63)))").alias("fingerprint"),
        F.array(*(F.expr(f"xxhash64({band})") for band in minhash_exprs)).alias(
            "bucket"
        ),
    )
    return signatures.withColumn("bucket", F.explode("bucket"))


def _with_bucket_size(members: DataFrame) -> DataFrame:
    """Add the bucket ``size`` to each member and drop singleton buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_on(members, sizes.filter("size > 1"), "bucket")


def _split_buckets_by_rare_tokens(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket into one sub-bucket per rare token of its members (prefix filtering).

    A set shares at least a ``threshold`` fraction of its tokens with any similar set, so under a
    global token ordering the prefixes of two similar sets must overlap.
    """
    tokens = project(
        referenced_rows(sets, members, "id"), "id", token=F.explode("tokens")
    )
    token_counts = tokens.groupBy("token").agg(F.count("*").alias("uses"))
    by_rarity = F.sort_array(F.collect_list(F.struct("uses", "token")))["token"]
    ranked = (
        lookup(tokens, token_counts, "token")
        .groupBy("id")
        .agg(by_rarity.alias("tokens"))
    )
    min_overlap = F.ceil(F.size("tokens") * threshold - 1e-9)
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    keyed = join_on(members, project(ranked, "id", token=F.explode(prefix)), "id")
    return keyed.withColumn("bucket", F.xxhash64("bucket", "token")).drop("token")


def _generate_candidate_pairs(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Generate candidate pairs per bucket, with about ``tile_size`` rows per join key and side."""
    num_stripes = F.ceil(F.col("size") / tile_size)
    stripe_id = F.pmod(F.xxhash64("id"), num_stripes)
    all_stripes = F.explode(F.sequence(F.lit(0), num_stripes - 1))
    member = F.struct("id", "length", "fingerprint")
    left = project(
        members, "bucket", a=member, stripe_a=stripe_id, stripe_b=all_stripes
    )
    right = project(
        members, "bucket", b=member, stripe_b=stripe_id, stripe_a=all_stripes
    )
    # Spark underestimates exploded rows and might broadcast them, so hint a sort-merge join.
    tiles = join_on(left, right.hint("merge"), ["bucket", "stripe_a", "stripe_b"])
    # Each token in the symmetric difference flips at most one fingerprint bit.
    hamming_distance = F.expr("bit_count(a.fingerprint ^ b.fingerprint)")
    max_distance = (
        F.expr("a.length + b.length") * ((1 - threshold) / (1 + threshold)) + 1e-9
    )
    candidates = tiles.filter(
        F.expr("a.id < b.id") & (hamming_distance <= max_distance)
    )
    return project(candidates, id_a="a.id", id_b="b.id")
