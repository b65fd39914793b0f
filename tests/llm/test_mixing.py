from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from loadbay.llm.mixing import mix_sources
from loadbay.llm.queries import source_mix_usage
from tests.llm.support import collect_by_id, split, table
from tests.support import to_multiset, settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "Z", "hot", "é", None, "hot", "😀", "\uffff", ""]
ROWS = [(n, "w " * (n * 7 % 23), SOURCES[n % 9]) for n in range(900)] + [
    (900, None, "silent"),
    (901, "w " * 5, "tiny"),
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_targets(sizes, budget_share=1.5):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = budget_share * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    return sizes


@pytest.mark.parametrize("partitions, options", [(1, {}), (5, NO_COALESCE_CONF)])
def test_schedule_matches_serial_queue_regardless_of_partitioning(
    spark, partitions, options
):
    docs = table(spark, SCHEMA, ROWS, partitions)
    sort_keys = dict(docs.select("doc_id", F.xxhash64("doc_id", F.lit(0))).collect())
    sizes = compute_source_sizes(ROWS)
    cumulative_sizes = Counter()
    queue = []
    targets = compute_expected_targets(sizes)
    for epoch in (0, 1):
        for doc_id, text, source in sorted(ROWS, key=lambda row: sort_keys[row[0]]):
            if size := len(split(text)):
                cumulative_sizes[source] += size
                queue.append(
                    (
                        round(cumulative_sizes[source] / targets[source], 12),
                        epoch,
                        doc_id,
                        size,
                    )
                )
    with settings(spark, options):
        actual = (
            mix_sources(docs, [5, 2, 1], 1.5).schedule.orderBy("position").collect()
        )

    position, expected = 0, []
    for finish_time, epoch, doc_id, size in sorted(queue):
        if (position := position + size) <= 1.5 * sizes.total():
            expected.append((doc_id, epoch))
    assert sorted((row.doc_id, row.epoch) for row in actual) == sorted(expected)
    assert [row.position for row in actual[1:]] == [
        row.position + row.size for row in actual[:-1]
    ]
    expected_times = [time for time, *_ in sorted(queue)[: len(actual)]]
    assert [row.finish_time for row in actual] == pytest.approx(expected_times)


def test_named_weights_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "w " * 200_000, "a"),
        (2, "x y", None),
        (2, "x y", None),
        (3, "z", "unnamed"),
    ]
    rows += [(4, "", "a"), (None, "z", "a")]
    docs = table(spark, SCHEMA, rows).withColumns(
        {"size": F.lit("own"), "epoch": F.lit("own")}
    )
    mixture = mix_sources(
        docs, {"a": 1, None: 1, "absent": 9}, budget_share=9, max_epochs=3
    )
    expected_usage = [
        (1, 600_000.0, 600_000),
        (2, 6.0, 6),
        (3, 0.0, 0),
        (4, 600_000.0, 0),
    ]
    assert to_multiset(mixture.usage(), "doc_id", "target", "taken") == to_multiset(
        expected_usage
    )
    expected_docs = [(doc_id, epoch, "own") for doc_id in (1, 2) for epoch in range(3)]
    assert to_multiset(mixture.documents(), "doc_id", "epoch", "size") == to_multiset(
        expected_docs
    )


def test_handles_empty_input(spark):
    mixture = mix_sources(table(spark, SCHEMA, []), [1])
    assert mixture.usage().collect() == mixture.documents().collect() == []


def test_query_samples_each_source_to_within_one_document_of_target(
    spark, small_dir, sample_documents
):
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_documents]
    sizes = compute_source_sizes(rows)
    usage_by_id = collect_by_id(source_mix_usage(spark, small_dir))
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [
            usage_by_id[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
