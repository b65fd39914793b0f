"""Equi-joins that stay parallel when join keys are skewed.

These joins use no broadcast hints. Spark broadcasts an input below its size threshold and shuffles
otherwise, and adaptive query execution then splits a skewed partition across tasks. Skew handling
applies only under two conditions, which these functions ensure:

* Both inputs must come directly from the join's own shuffle, and the next operator must not rely
  on that shuffle's partitioning. ``join_on`` guarantees this.
* The skewed side must not be the nullable side of an outer join. Use ``lookup`` when the right side
  has one row per key, and ``left_join_many`` when the right side can itself be skewed.

When neither side can be skewed, ``join_one_to_one`` lets Spark reuse an existing partitioning.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions import quoted
from loadbay.functions.comparison import EXACT, Comparison

# Column names that both sides share, or a mapping from left to right column names.
Keys = str | Sequence[str] | Mapping[str, str]

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    compare: Comparison = EXACT,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames and drop the right side's join keys.

    Null keys never match unless ``null_safe`` is set.
    """
    pairs = _key_pairs(on)
    aliases = [f"_right_key_{position}" for position in range(len(pairs))]
    right = right.withColumnsRenamed(dict(zip(pairs.values(), aliases)))
    conditions = []
    for left_name, right_name in zip(pairs, aliases):
        left_key = _isolate_shuffle_key(compare.key_sql(left, left_name), how)
        right_key = _isolate_shuffle_key(compare.key_sql(right, right_name), how)
        if null_safe:
            conditions.append(f"{left_key} <=> {right_key}")
            continue
        conditions += [f"{left_key} = {right_key}", f"{right_name} IS NOT NULL"]
        if how in ("inner", "left_semi"):
            conditions.append(f"{quoted(left_name)} IS NOT NULL")
    return left.join(right, F.expr(" AND ".join(conditions)), how).drop(*aliases)


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Like ``join_on``, for inputs that each have at most one row per join key.

    An input that is already grouped or bucketed by the key is not shuffled again.
    """
    pairs = _key_pairs(on)
    aliases = [f"_sole_key_{position}" for position in range(len(pairs))]
    right = right.withColumnsRenamed(dict(zip(pairs.values(), aliases)))
    condition = " AND ".join(
        f"{quoted(name)} = {alias}" for name, alias in zip(pairs, aliases)
    )
    return left.join(right, F.expr(condition), how).drop(*aliases)


def lookup(
    rows: DataFrame, dimension: DataFrame, on: Keys, *, compare: Comparison = EXACT
) -> DataFrame:
    """Left join a dimension that has one row per key. Unmatched rows get nulls."""
    return join_on(rows, dimension, on, "left", compare=compare)


def star_join(fact: DataFrame, dimensions: Iterable[DataFrame]) -> DataFrame:
    """Left join each dimension on its first column, which must also exist in the fact table.

    Every join may shuffle the columns added so far, so list the widest dimension last.
    """
    for dimension in dimensions:
        fact = lookup(fact, dimension, dimension.columns[0])
    return fact


def referenced_rows(
    rows: DataFrame,
    referrers: DataFrame,
    on: Keys,
    *,
    compare: Comparison = EXACT,
    null_safe: bool = False,
) -> DataFrame:
    """Semi-join ``rows`` to ``referrers``, shuffling only the distinct keys of ``referrers``."""
    keys = _distinct_keys(referrers, on)
    return join_on(rows, keys, on, "left_semi", compare=compare, null_safe=null_safe)


def unreferenced_rows(
    rows: DataFrame,
    referrers: DataFrame,
    on: Keys,
    *,
    compare: Comparison = EXACT,
    null_safe: bool = False,
) -> DataFrame:
    """Anti-join ``rows`` to ``referrers``, returning the complement of ``referenced_rows``."""
    keys = _distinct_keys(referrers, on)
    return join_on(rows, keys, on, "left_anti", compare=compare, null_safe=null_safe)


def left_join_many(
    left: DataFrame, right: DataFrame, on: Keys, *, compare: Comparison = EXACT
) -> DataFrame:
    """Left join a right side that may have any number of rows per key.

    Unions an inner join, which supports skew splitting on both sides, with the unmatched left rows.
    """
    matched = join_on(left, right, on, compare=compare)
    unmatched = unreferenced_rows(left, right, on, compare=compare)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def resolve_reference(
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    parent_key: str,
    *,
    compare: Comparison = EXACT,
) -> DataFrame:
    """Replace a foreign key with the matching parent's key, or null if no parent matches.

    Every child row is returned exactly once, even if parent keys are duplicated.
    """
    key_expr = compare.key_sql(parents, parent_key)
    key_variants = parents.selectExpr(key_expr, quoted(parent_key)).toDF(
        foreign_key, "_parent"
    )
    if compare is EXACT:
        canonical_keys = key_variants.distinct()
    else:
        canonical_keys = key_variants.groupBy(foreign_key).agg(
            F.min("_parent").alias("_parent")
        )
    resolved = lookup(children, canonical_keys, foreign_key, compare=compare)
    return resolved.withColumn(foreign_key, F.col("_parent")).drop("_parent")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _key_pairs(on: Keys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _distinct_keys(right: DataFrame, on: Keys) -> DataFrame:
    return right.select(*_key_pairs(on).values()).distinct()


def _isolate_shuffle_key(key: str, how: str) -> str:
    """Wrap the join key in an equivalent expression that only this join type partitions by.

    With the bare column, Spark would share one shuffle between the join and an adjacent operator on
    the same key, which silently disables skew handling and leaves a hot key in a single task.
    """
    return f"greatest({', '.join([key] * (2 + _JOIN_TYPES.index(how)))})"
