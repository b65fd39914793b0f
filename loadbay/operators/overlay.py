"""Fill null fields in a primary system's records from a fallback system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.comparison import EXACT, Comparison
from loadbay.operators.aggregates import max_per_key, group_rows
from loadbay.operators.joins import join_on
from loadbay.operators.tables import union_tables, project
from loadbay.sources.scratch import materialize


def coalesce_records(
    keys: DataFrame,
    primary: DataFrame,
    fallback: DataFrame,
    fields: Sequence[str],
    max_fields: Sequence[str] = (),
    compare: Comparison = EXACT,
) -> DataFrame:
    """Coalesce each primary version of a record with each of its fallback versions.

    Non-null primary values take precedence. The result has one row per key and distinct
    combination of ``fields``, with the maximum of each of ``max_fields``. A key missing from one
    side is treated as a single all-null version on that side.

    The cross product of versions is never built. A fallback version's contribution depends only on
    which primary fields are null, so the fallback side is first deduplicated per null pattern. The
    cost then scales with the output size.

    Args:
        keys: One column of requested keys, which may include null. Both sides must have a column
            with the same name.
    """
    (key,) = keys.columns
    names = [*fields, *max_fields]
    pattern_keys = [key, "_gaps"]
    null_mask = F.concat(*(F.isnull(name).cast("int").cast("string") for name in names))
    primary = project(primary.dropna(subset=key), key, *names, _gaps=null_mask)
    fallback = fallback.dropna(subset=key).select(key, *names)
    patterns = materialize(
        _null_patterns(keys, primary, fallback, "1" * len(names), compare)
    )

    def pad_and_deduplicate(versions: DataFrame, exists_flag: str) -> DataFrame:
        padded = union_tables(
            [versions, patterns.filter(~F.col(exists_flag)).select(pattern_keys)]
        )
        return max_per_key(padded, [*pattern_keys, *fields], max_fields, compare)

    masked_columns = {
        name: F.when(F.substring("_gaps", position, 1) == "1", F.col(name))
        for position, name in enumerate(names, start=1)
    }
    fill_values = join_on(fallback, patterns.select(pattern_keys), key, compare=compare)
    fill_values = pad_and_deduplicate(
        fill_values.withColumns(masked_columns), "in_fallback"
    )
    fill_values = project(
        fill_values, *pattern_keys, **{f"_filler_{name}": name for name in names}
    )
    primary_values = pad_and_deduplicate(primary, "in_primary")

    joined = join_on(
        primary_values, fill_values, pattern_keys, compare=compare, null_safe=True
    )
    coalesced = joined.withColumns(
        {name: F.coalesce(name, f"_filler_{name}") for name in names}
    )
    return max_per_key(coalesced, [key, *fields], max_fields, compare)


def _null_patterns(
    keys: DataFrame,
    primary: DataFrame,
    fallback: DataFrame,
    all_nulls: str,
    compare: Comparison,
) -> DataFrame:
    """Return one row per requested key and primary null pattern, flagging which sides have it."""
    (key,) = keys.columns
    key_occurrences = union_tables(
        [
            project(keys, key, wanted=F.lit(True)),
            primary.select(key, "_gaps"),
            project(fallback, key, in_fallback=F.lit(True)),
        ]
    )
    key_summary = group_rows(
        key_occurrences,
        [key],
        F.bool_or("wanted").alias("wanted"),
        (F.count("in_fallback") > 0).alias("in_fallback"),
        F.collect_set("_gaps").alias("patterns"),
        compare=compare,
    )
    return project(
        key_summary.filter("wanted").withColumn("pattern", F.explode_outer("patterns")),
        key,
        "in_fallback",
        in_primary=F.isnotnull("pattern"),
        _gaps=F.coalesce("pattern", F.lit(all_nulls)),
    )
