"""Gapless sequential ID generation without a single-partition sort."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.session import shuffle_partitions
from loadbay.sources.scratch import materialize


def add_identity(
    rows: DataFrame,
    name: str = "id",
    start: int = 1,
    step: int = 1,
    last: Column | None = None,
) -> DataFrame:
    """Assign sequential IDs ``start``, ``start + step`` and so on to distinct rows.

    Rows are ordered by a hash of their values, so IDs are deterministic under any partitioning and
    skewed values are distributed evenly. The hash range is split into a few buckets per task; each
    bucket is numbered independently and offset by the row counts of the preceding buckets. Only
    those counts are collected to the driver.

    Args:
        last: Rows matching this condition are numbered after all other rows.
    """
    bits = shuffle_partitions(rows.sparkSession).bit_length() + 1
    row_hash = F.xxhash64(*rows.columns)
    bucket_id = F.shiftright(row_hash, 64 - bits) + 2 ** (bits - 1)
    if last is not None:
        bucket_id += F.when(last, 2**bits).otherwise(0)
    bucketed = materialize(rows.withColumn("_slice", bucket_id.cast("int")))

    sizes = dict(bucketed.groupBy("_slice").count().collect())
    offsets = list(
        accumulate((sizes.get(bucket, 0) for bucket in range(2 * 2**bits)), initial=0)
    )
    row_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice"
    )
    row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(row_hash, *rows.columns)
    )
    return bucketed.withColumn(name, (row_offset + row_number - 1) * step + start).drop(
        "_slice"
    )
