"""Compare every query that can be expressed in SQL with its reference SQL."""

import pytest

from loadbay.cli import QUERIES
from loadbay.examples import columns, filters, joins, tables
from loadbay.expected import load_expected_sql
from tests.support import assert_matches_sql, run_sql

# The reference SQL for these queries omits the id column because ids may be assigned in any order.
UNNUMBERED_NAMES = {
    "stage_accounts": "unnumbered_accounts",
    "stage_addresses": "unnumbered_addresses",
    "address_register_append": "unnumbered_address_register",
}
EXAMPLES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), sql, id=name.lower()
    )
    for module in (columns, filters, joins, tables)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


def check(query_name, result_df, source_dir):
    if query_name in UNNUMBERED_NAMES:
        ids = sorted(row.id for row in result_df.select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
        result_df = result_df.drop("id")
    assert_matches_sql(
        result_df,
        source_dir,
        load_expected_sql(UNNUMBERED_NAMES.get(query_name, query_name)),
    )


@pytest.mark.parametrize(("example", "sql"), EXAMPLES)
def test_example_matches_reference_sql(spark, messy_dir, example, sql):
    assert_matches_sql(example(spark, messy_dir), messy_dir, sql)
    assert run_sql(messy_dir, sql)[1]


def test_identity_example_assigns_consecutive_ids(spark, messy_dir):
    result_df = tables.add_identity(spark, messy_dir)
    assert_matches_sql(
        result_df.drop("id"), messy_dir, "SELECT DISTINCT * FROM history_lines"
    )
    ids = sorted(row.id for row in result_df.collect())
    assert ids and ids == list(range(1, len(ids) + 1))
