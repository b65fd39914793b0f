import random
from itertools import combinations, product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadbay.functions.comparison import FOLDED
from loadbay.operators import components, hierarchy
from loadbay.operators.aggregates import attach_list, max_per_key, distinct_rows
from loadbay.operators.identity import add_identity
from loadbay.operators.joins import join_one_to_one, left_join_many, resolve_reference
from loadbay.operators.ordering import merge_spans, with_previous
from loadbay.operators.overlay import coalesce_records
from loadbay.operators.similarity import similar_pairs
from loadbay.operators.tables import cast_columns
from loadbay.sources.scratch import materialize
from tests.physical_plans import NO_BROADCAST_CONF, get_executed_plan, plans_that_scale
from tests.support import to_multiset, collect_as_dict, settings

FORCE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, 60_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )


def count_passes(monkeypatch, module):
    materialize_calls = []
    monkeypatch.setattr(
        module, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    return materialize_calls


@pytest.mark.parametrize(
    "careless",
    [
        lambda df: df.join(df.groupBy("key").count(), "key"),
        lambda df: df.selectExpr("row_number() OVER (ORDER BY payload)"),
        lambda df: df.crossJoin(df),
    ],
    ids=["shared shuffle", "global window", "cross join"],
)
def test_plan_check_rejects_unscalable_plans(spark, hot_rows, careless):
    with pytest.raises(AssertionError), plans_that_scale(spark) as checked_dfs:
        checked_dfs.append(careless(hot_rows))


def test_resolve_reference_uses_skew_join_between_aggregations_on_join_key(
    spark, hot_rows
):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        resolved_df = resolve_reference(hot_rows, "key", spark.range(500), "id")
        counts_df = resolved_df.groupBy("key").agg(F.count("*"), F.max("payload"))
        assert sum(row[1] for row in counts_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(counts_df)


def test_left_join_many_uses_skew_join_for_skewed_right_side(spark, hot_rows):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        joined_df = left_join_many(spark.range(-2, 1000).toDF("key"), hot_rows, "key")
        assert len(joined_df.collect()) == 60_002
        assert "skew=true" in get_executed_plan(joined_df)


def test_one_to_one_join_reuses_input_partitioning(spark, hot_rows):
    grouped = hot_rows.groupBy("key")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = join_one_to_one(
            grouped.count(), grouped.agg(F.max("payload")), "key"
        )
        assert (
            get_executed_plan(joined_df).count("Exchange") == 2
            and joined_df.count() == 1000
        )


def test_case_insensitive_reference_resolves_to_single_parent_key(spark):
    children_df = spark.createDataFrame(
        [(1, "ab "), (2, "x"), (3, None)], "id int, parent string"
    )
    parents_df = spark.createDataFrame([("Ab",), ("AB",), (None,)], "key string")
    resolved_df = resolve_reference(
        children_df, "parent", parents_df, "key", compare=FOLDED
    )
    assert collect_as_dict(resolved_df, "id", "parent") == {1: "AB", 2: None, 3: None}


def test_case_insensitive_grouping_keeps_minimum_original_key(spark):
    data = [
        (1, "abc", "a"),
        (1, "ABC", "B"),
        (1, "abc ", None),
        (1, None, "c"),
        (1, "", "d"),
    ]
    df = spark.createDataFrame(data, "id int, key string, value string")
    assert distinct_rows(df.drop("value")).count() == 5
    assert to_multiset(distinct_rows(df.select("key"), FOLDED)) == to_multiset(
        [("ABC",), (None,), ("",)]
    )
    max_df = max_per_key(df, ["id", "key"], ["value"], FOLDED)
    assert collect_as_dict(max_df, "key", "value") == {"ABC": "B", None: "c", "": "d"}
    key_list_df = attach_list(df.select("id").distinct(), df, "id", "key", "|", FOLDED)
    assert key_list_df.first().key == "|ABC"


def test_cast_columns_raises_instead_of_truncating(spark):
    df = spark.range(99, 101)
    assert to_multiset(cast_columns(df, {"id": "string"}, {"id": 3})) == to_multiset(
        [("99",), ("100",)]
    )
    with pytest.raises(SparkRuntimeException, match="longer than 2"):
        cast_columns(df, {"id": "string"}, {"id": 2}).collect()


def test_identity_has_no_gaps_and_ignores_partitioning(spark):
    df = spark.range(3000).selectExpr("nullif(id, 0) AS n", "'same' AS constant")

    def assign_ids(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            repartitioned_df = df.repartition(num_partitions)
            return collect_as_dict(
                add_identity(
                    repartitioned_df, start=10, step=2, last=F.expr("n < 100")
                ),
                "n",
                "id",
            )

    ids = assign_ids(1)
    assert sorted(ids.values()) == list(range(10, 6010, 2))
    assert sorted(ids[n] for n in range(1, 100)) == list(range(6010 - 2 * 99, 6010, 2))
    assert assign_ids(37) == ids


def test_coalesce_records_matches_cross_product_of_versions(spark):
    rng = random.Random(3)
    schema = "key int, a string, b string, top string"

    def generate_versions(keys):
        values = [None, "", "x", "y"]
        return [(rng.choice(keys), *rng.choices(values, k=3)) for _ in range(40)]

    def get_versions(key, rows):
        return [row[1:] for row in rows if key is not None and row[0] == key] or [
            (None,) * 3
        ]

    primary = generate_versions([None, 1, 2, 3])
    fallback = generate_versions([None, 2, 3, 4])
    keys, expected = [None, *range(6)], {}
    for key in keys:
        for primary_row, fallback_row in product(
            get_versions(key, primary), get_versions(key, fallback)
        ):
            a, b, top = (
                default if value is None else value
                for value, default in zip(primary_row, fallback_row)
            )
            candidates = [
                value for value in (expected.get((key, a, b)), top) if value is not None
            ]
            expected[key, a, b] = max(candidates, default=None)
    result_df = coalesce_records(
        spark.createDataFrame([(key,) for key in keys], "key int"),
        spark.createDataFrame(primary, schema),
        spark.createDataFrame(fallback, schema),
        ["a", "b"],
        ["top"],
    )
    assert to_multiset(result_df) == to_multiset(
        (*group, top) for group, top in expected.items()
    )


def test_coalesce_records_avoids_row_explosion_on_hot_key(spark):
    versions_df = spark.range(200_000).selectExpr("0L AS key", "string(id) AS po")
    assert (
        coalesce_records(
            spark.range(1).toDF("key"), versions_df, versions_df, ["po"]
        ).count()
        == 200_000
    )


def test_previous_row_is_found_across_partitions(spark):
    rng = random.Random(5)
    data = [
        (rng.choice(["hot"] * 9 + [None, f"k{n % 40}"]), n // 7, n) for n in range(2000)
    ]
    expected, last_by_key = {}, {}
    for key, _, row_id in data:
        expected[row_id], last_by_key[key] = last_by_key.get(key), row_id
    rng.shuffle(data)
    df = spark.createDataFrame(data, "key string, time int, n int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = with_previous(df, ["key"], ["time", "n"], ["n"])
        assert collect_as_dict(lagged_df, "n", "previous.n") == expected


def test_merge_spans_combines_nested_and_adjacent_intervals(spark):
    data = [(1, 10, 1), (2, 3, 1), (11, 12, 1), (11, 12, 1), (14, 14, 1)]
    spans_df = spark.createDataFrame(data, "a int, b int, n int").withColumn(
        "key", F.lit(None)
    )
    merged_df = merge_spans(spans_df, ["key"], "a", "b", lambda end: end + 1, ["n"])
    assert to_multiset(merged_df, "a", "b", "n") == to_multiset(
        [(1, 12, 4), (14, 14, 1)]
    )


def generate_parent_graph(seed):
    """Build a parent map with a long chain, a long cycle with a long tail, orphans and random edges."""
    rng = random.Random(seed)
    nodes = [f"n{number}" for number in rng.sample(range(600), 600)]
    parent_indices = [max(0, n - 1) for n in range(200)]
    parent_indices += [200 + (n + 1) % 71 for n in range(71)] + list(range(270, 350))
    parents = {
        nodes[child]: nodes[parent] for child, parent in enumerate(parent_indices)
    }
    remaining_nodes = nodes[len(parent_indices) :]
    return parents | {
        node: rng.choice([None, "gone", node, *remaining_nodes[::6]])
        for node in remaining_nodes
    }


def get_ancestor_chain(node, parents):
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


def test_resolve_roots_matches_naive_traversal(spark, monkeypatch):
    parents = generate_parent_graph(1)
    materialize_calls = count_passes(monkeypatch, hierarchy)
    expected = []
    for node, parent in parents.items():
        chain = get_ancestor_chain(node, parents)
        last_ancestor = chain[-1]
        if parents[last_ancestor] == last_ancestor:
            expected.append(
                (
                    node,
                    parent,
                    "rooted",
                    last_ancestor,
                    len(chain) - 1,
                    "/".join(chain[::-1]),
                )
            )
        else:
            status = "cycle" if parents[last_ancestor] in parents else "orphan"
            expected.append((node, parent, status, None, None, None))
    nodes_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    assert to_multiset(hierarchy.resolve_roots(nodes_df)) == to_multiset(expected)
    assert len(materialize_calls) <= 6


@pytest.mark.parametrize(
    "parents",
    [
        generate_parent_graph(2),
        {"a": "b", "b": "a", "c": "a"},
        dict(zip("abcd", "bcda")),
    ],
    ids=["tangled", "two-loop", "four-loop"],
)
def test_subtree_sums_match_naive_traversal(spark, parents):
    weights = {node: position for position, node in enumerate(parents, start=1)}
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_chain(node, parents):
            expected[ancestor] += weights[node]
    data = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(data, "node string, parent string, w bigint")
    assert (
        collect_as_dict(hierarchy.subtree_sums(nodes_df, ["w"]), "node", "total_w")
        == expected
    )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    rng = random.Random(7)
    materialize_calls = count_passes(monkeypatch, components)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1001, 1500)),
        (1600, 1600),
    ]
    components_df = components.connected_components(
        spark.range(1700), spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected = {
        n: 0 if n < 1000 else 1001 if 1000 < n <= 1500 else n for n in range(1700)
    }
    assert collect_as_dict(components_df, "id", "component") == expected
    assert len(materialize_calls) <= 15


def test_similar_pairs_has_exact_scores_and_high_recall_regardless_of_bucket_limit(
    spark,
):
    rng = random.Random(11)
    common_tokens = [f"city{n}" for n in range(14)]
    token_sets = []
    for _ in range(120):
        cluster_tokens = [f"t{n}" for n in rng.sample(range(400), 16)]
        token_sets += [
            {*common_tokens, *rng.sample(cluster_tokens, rng.randint(9, 16))}
            for _ in range(3)
        ]
    token_sets += [{*common_tokens, f"only{n}"} for n in range(20)] + [{"alone"}]
    jaccard_scores = {
        (a, b): len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b])
        for a, b in combinations(range(len(token_sets)), 2)
    }
    expected = to_multiset(
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.7
    )
    df = spark.createDataFrame(
        list(enumerate(map(sorted, token_sets))), "id int, tokens array<string>"
    )

    actual = to_multiset(similar_pairs(df, 0.7, crowd=1000))
    assert actual <= expected and actual.total() >= 0.98 * expected.total() > 400
    with plans_that_scale(spark) as checked_dfs:
        checked_dfs.append(similar_pairs(df, 0.7, crowd=3))
        assert to_multiset(checked_dfs[-1]) == actual
