"""Bloom filter prefiltering to avoid shuffling rows that cannot match.

A key set too large to broadcast still fits in a fixed-size Bloom filter, which rules out most
non-matching rows. There are no false negatives. The false positive rate is about 4% at ten million
keys and rises beyond that, which affects only performance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.comparison import EXACT, Comparison
from loadbay.operators.joins import fits_broadcast, join_on
from loadbay.operators.tables import union_tables

# Each key sets one bit in each word of its block. The total filter size is 8 MB.
_BLOCKS = 2**18
_BLOOM_WORD_COLUMNS = tuple(f"_word_{position}" for position in range(4))


def can_prefilter(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled. If not, ``split_candidates`` excludes no rows."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
        >= 0
    )


def split_candidates(
    rows: DataFrame, column: str, keys: DataFrame, compare: Comparison = EXACT
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches for ``keys`` and non-matches.

    Rows with equal ``column`` values go to the same output. Null is treated as a regular value.

    Args:
        keys: Single-column DataFrame, which may contain duplicates.
    """
    if not can_prefilter(rows):
        return rows, rows.filter("false")
    marked = mark_candidates(rows, column, keys, "_passes", compare)
    return marked.filter("_passes").drop("_passes"), marked.filter("NOT _passes").drop(
        "_passes"
    )


def mark_candidates(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    name: str,
    compare: Comparison = EXACT,
) -> DataFrame:
    """Like ``split_candidates``, but add a flag ``name`` that is false for definite non-matches."""
    if not can_prefilter(rows):
        return rows.withColumn(name, F.lit(True))
    hash_sql = f"xxhash64({compare.key_sql(rows, column)})"
    block_id = F.expr(f"pmod(shiftright({hash_sql}, 32), {_BLOCKS})")
    bits = {
        word: F.expr(f"shiftleft(1L, int(shiftright({hash_sql}, {6 * position}) & 63))")
        for position, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_filter = (
        keys.select(keys[0].try_cast(rows.schema[column].dataType).alias(column))
        .groupBy(block_id.alias("_block"))
        .agg(*(F.bit_or(bit).alias(word) for word, bit in bits.items()))
    )
    probed = rows.join(F.broadcast(bloom_filter), block_id == F.col("_block"), "left")
    is_hit = F.least(
        *(bit.bitwiseAND(F.col(word)).eqNullSafe(bit) for word, bit in bits.items())
    )
    return probed.withColumn(name, is_hit).drop("_block", *_BLOOM_WORD_COLUMNS)


def sparse_lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Like ``lookup``, for a dimension that few rows match. Only candidate rows are shuffled.

    The join is null-safe. Unless Spark can broadcast the dimension, both inputs are read twice, so
    they should be materialized.
    """
    if fits_broadcast(dimension):
        return join_on(rows, dimension, key, "left", null_safe=True)
    candidates, unmatched = split_candidates(rows, key, dimension.select(key))
    return union_tables(
        [join_on(candidates, dimension, key, "left", null_safe=True), unmatched]
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with unique keys. Only the keys are shuffled."""
    duplicate_keys = (
        rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    return split_candidates(rows, key, duplicate_keys.select(key))
