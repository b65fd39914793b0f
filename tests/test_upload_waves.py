from collections import defaultdict
from pathlib import Path

import pytest

from loadbay.config import DEFAULT_RUN
from loadbay.exchange.queries import crm_upload_plan
from loadbay.exchange.waves import FOREIGN_KEYS, plan_upload, write_upload
from loadbay.plans.daily import StagedRun
from loadbay.plans.deliverables import DELIVERABLES
from loadbay.sources.stored import StoredFiles
from tests.costs import incompressible_text, measure_shuffle_bytes
from tests.physical_plans import plans_that_scale
from tests.support import to_multiset


def to_nullable_string(value):
    return None if value is None else str(value)


def compute_expected_plan(tables):
    rows_by_node = defaultdict(list)
    for name, rows in tables.items():
        for row in rows:
            rows_by_node[name, to_nullable_string(row[DELIVERABLES[name].key])].append(
                row
            )

    def get_parents(node):
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table == node[0]]
        referenced_nodes = {
            (fk.target, row[fk.column])
            for row in rows_by_node[node]
            for fk in foreign_keys
        }
        return {
            parent
            for parent in referenced_nodes
            if parent[1] and parent in rows_by_node
        }

    def has_invalid_key(node):
        return not node[1] or len(rows_by_node[node]) > 1

    def compute_wave(node, path=()):
        if has_invalid_key(node) or node in path:
            return None
        parent_waves = [
            compute_wave(parent, (*path, node)) for parent in get_parents(node)
        ]
        return None if None in parent_waves else 1 + max(parent_waves, default=0)

    for node, rows in rows_by_node.items():
        status = (
            "bad_key"
            if has_invalid_key(node)
            else "ready" if compute_wave(node) else "blocked"
        )
        yield *node, len(rows), len(get_parents(node)), status, compute_wave(node)


@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
def test_upload_plan_matches_recursive_reference_and_all_rows_are_written(
    request, spark, target, data
):
    with plans_that_scale(spark):
        plan = crm_upload_plan(
            spark, request.getfixturevalue(data), target=target
        ).collect()
    run = StagedRun(spark, target, DEFAULT_RUN.run_date)
    tables = {name: df.collect() for name, df in run.tables().items()}
    assert to_multiset(plan) == to_multiset(compute_expected_plan(tables))
    assert {row.status for row in plan} == {"ready", "blocked", "bad_key"}

    partition_by_key = {row[:2]: row.wave or row.status for row in plan}
    output_dir = Path(StoredFiles(spark, f"{run.folder}/waves").current())
    for name, rows in tables.items():
        table_dirs = [
            path
            for path in output_dir.glob(f"*/{name}")
            if any(path.rglob("*.parquet"))
        ]
        written_rows = [
            row
            for path in table_dirs
            for row in spark.read.parquet(str(path)).collect()
        ]
        key_column = DELIVERABLES[name].key
        assert to_multiset(written_rows) == to_multiset(
            (*row, partition_by_key[name, to_nullable_string(row[key_column])])
            for row in rows
        )


def test_upload_plan_handles_long_chains_cycles_and_invalid_ancestors(spark):
    chain = [(f"c{n}", f"c{n - 1}") for n in range(70)] + [("top", "")]
    cycles = [("self", "self"), ("a", "b"), ("b", "a"), ("under", "a")]
    invalid_key_cases = [
        ("twice", "c0"),
        ("twice", "c1"),
        ("child", "twice"),
        ("", "c0"),
        (None, "c0"),
    ]
    accounts_df = spark.createDataFrame(
        chain + cycles + invalid_key_cases, "dc_id_no string, dc_parent_id_no string"
    )
    (plan_df,) = plan_upload({"channel_accounts": accounts_df.coalesce(1)}).values()
    assert to_multiset(plan_df) == to_multiset(
        compute_expected_plan({"channel_accounts": accounts_df.collect()})
    )
    assert plan_df.groupBy().max("wave").first()[0] == 70


def test_write_upload_partitions_rows_by_wave_with_limited_shuffle(spark, target):
    edges = [
        (f"{level}-{n}", f"{level - 1}-{n}") for level in range(2) for n in range(1000)
    ]
    edges += [(f"twice-{n // 2}", "") for n in range(1000)]
    edges += [("2-0", "1-0"), ("below", "twice-0"), (None, "")]
    rows = [(*edge, incompressible_text(n)) for n, edge in enumerate(edges)]
    accounts_df = spark.createDataFrame(
        rows, "dc_id_no string, dc_parent_id_no string, note string"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_upload({"channel_accounts": accounts_df}, target)
    )
    assert shuffle_bytes < 0.5 * len(rows) * 2000

    expected_plan = compute_expected_plan({"channel_accounts": accounts_df.collect()})
    partition_by_key = {
        key: wave or status for _, key, _, _, status, wave in expected_plan
    }
    table_dirs = Path(StoredFiles(spark, target).current()).glob("*/channel_accounts")
    written_rows = [
        row for path in table_dirs for row in spark.read.parquet(str(path)).collect()
    ]
    assert to_multiset(written_rows) == to_multiset(
        (*row, partition_by_key[row[0]]) for row in rows
    )
