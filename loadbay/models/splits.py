"""Deterministic train/test splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TEST_SPLIT_MODULUS = 5


def assign_split(key: str, label: str) -> Column:
    """Return 'unlabelled' for null labels, 'test' for every fifth key and 'train' otherwise."""
    is_test = F.col(key) % _TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.isnull(label), "unlabelled").when(is_test, "test").otherwise("train")
    )


def filter_training_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.filter("split = 'train'")
