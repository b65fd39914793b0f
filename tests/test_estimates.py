"""Check that approximate reports stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from loadbay.analytics import queries
from loadbay.analytics.shipments import filter_star_by_lookback
from loadbay.analytics.sizing import find_frequent_keys
from loadbay.config import DEFAULT_RUN
from loadbay.expected import load_expected_sql
from loadbay.matching.queries import similar_job_addresses
from tests.physical_plans import get_executed_plan
from tests.support import to_multiset, collect_as_dict, run_sql


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, name):
    return run_sql(folder, load_expected_sql(name))[1]


def test_window_distinct_counts_within_error_bounds(spark, folder):
    approx_rows = sorted(queries.approx_window_reach(spark, folder).collect())
    exact_rows = sorted(query_exact_rows(folder, "exact_window_reach"))
    for estimates, counts in zip(approx_rows, exact_rows, strict=True):
        assert estimates[:2] == counts[:2]
        for estimate, count in zip(estimates[2:], counts[2:], strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_lag_quantiles_within_error_bounds(spark, folder):
    lags_by_group = {
        row[:2]: row[2] for row in query_exact_rows(folder, "sorted_load_lags")
    }
    approx_rows = queries.approx_load_lag_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in approx_rows) == to_multiset(lags_by_group)
    for row in approx_rows:
        lags = lags_by_group[row[:2]]
        assert (row.shipment_count, row.min_lag, row.max_lag) == (
            len(lags),
            lags[0],
            lags[-1],
        )
        assert list(row[3:]) == sorted(row[3:])
        for lag, quantile in [
            (row.p50_lag, 0.5),
            (row.p90_lag, 0.9),
            (row.p99_lag, 0.99),
        ]:
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.005 * len(lags) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_frequent_keys_within_error_bounds(spark, folder):
    ((total,),) = run_sql(folder, "SELECT count(*) FROM shipments")[1]
    counts = {row[:2]: row[2] for row in query_exact_rows(folder, "exact_key_counts")}
    estimates = {
        row[:2]: row[2] for row in queries.approx_dominant_keys(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= 0.005 * total
        )


def test_frequent_keys_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(f"{key_expr} AS key")
    estimates = collect_as_dict(
        find_frequent_keys(df, ["key"]), "key_value", "estimated_rows"
    )
    assert estimates == {-1: pytest.approx(10_000, abs=1250)}


def test_similar_job_addresses(spark, folder):
    exact_pairs = to_multiset(query_exact_rows(folder, "all_similar_job_addresses"))
    approx_pairs = to_multiset(similar_job_addresses(spark, folder))
    assert approx_pairs <= exact_pairs
    assert exact_pairs.total() - approx_pairs.total() <= max(
        1, 0.05 * exact_pairs.total()
    )


def test_lookback_filter_on_stored_star_prunes_load_date_partitions(spark, small_dir):
    recent_df = filter_star_by_lookback(
        queries.shipment_star(spark, small_dir), DEFAULT_RUN
    )
    assert (
        ">= 2024-06-20"
        in get_executed_plan(recent_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )
