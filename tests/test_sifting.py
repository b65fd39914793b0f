import pytest

from loadbay.functions.comparison import EXACT, FOLDED
from loadbay.operators import sifting
from tests.costs import measure_input_rows
from tests.support import to_multiset, settings


@pytest.mark.parametrize(
    ("compare", "found"), [(EXACT, ["a", None]), (FOLDED, ["a", "A ", None])]
)
def test_split_candidates_splits_rows_by_key(spark, compare, found):
    values = ["a", "A ", "", "b", None]
    df = spark.createDataFrame(list(zip(values)), "key string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "other string")
    candidates_df, unmatched_df = sifting.split_candidates(df, "key", keys_df, compare)
    assert to_multiset(candidates_df) == to_multiset(zip(found))
    assert to_multiset(unmatched_df) == to_multiset(zip(values)) - to_multiset(
        zip(found)
    )


def test_sparse_lookup_is_correct_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(sifting, "_BLOCKS", 2)
    dimension_df = spark.range(0, 900, 3).selectExpr("int(id) AS id", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        result_df = sifting.sparse_lookup(spark.range(900), dimension_df, "id")
    assert to_multiset(result_df) == to_multiset(
        (n, None if n % 3 else -n) for n in range(900)
    )


def test_sparse_lookup_scans_once_when_dimension_is_broadcastable(spark):
    dimension_df = spark.range(3).selectExpr("id", "-id AS value")

    def run_lookup():
        return sifting.sparse_lookup(spark.range(900), dimension_df, "id").collect()

    assert measure_input_rows(spark, run_lookup) == 903


@pytest.mark.parametrize("limit", ["-1", "0", "10m"])
def test_null_and_duplicate_keys_match_at_any_broadcast_threshold(spark, limit):
    df = spark.sql("VALUES ('a'), ('a'), (''), (NULL) AS rows(key)")
    dimension_df = spark.sql("VALUES ('a', 1), (NULL, 2) AS dimension(key, value)")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        actual = to_multiset(sifting.sparse_lookup(df, dimension_df, "key"))
    assert actual == to_multiset([("a", 1), ("a", 1), ("", None), (None, 2)])
