import json
import random
import re
from dataclasses import replace
from datetime import date
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadbay import cli
from loadbay.audits.queries import column_width_check
from loadbay.config import DEFAULT_RUN
from loadbay.plans import queries
from loadbay.plans.daily import StagedRun, run_daily
from loadbay.plans.deliverables import (
    DELIVERABLES,
    SHIPMENT_DELIVERABLES,
    ColumnWidthError,
)
from loadbay.sources.catalog import Sources, SourceSchemaError
from loadbay.sources.delimited import read_csv
from loadbay.sources.stored import StoredFiles, StoredTable
from tests.messy import generate_messy_tables
from tests.physical_plans import plans_that_scale
from tests.support import (
    as_it_ran_on,
    assert_matches_sql,
    to_multiset,
    collect_as_dict,
    build_deliverable_sql,
    get_file_mtimes,
    line,
    run_sql,
    make_shipment,
    site,
)

RUN_DATE = DEFAULT_RUN.run_date


def collect_tables(run):
    return {name: to_multiset(df) for name, df in run.tables().items()}


def get_parquet_mtimes(folder):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(folder).items()
        if path.suffix == ".parquet"
    }


def make_interrupting_approver(table):
    def approve(name, _):
        if name == table:
            raise InterruptedError

    return approve


def test_run_is_resumable_atomic_and_idempotent(spark, messy_dir, target):
    sources = Sources.from_folder(spark, messy_dir)
    run = StagedRun(spark, target, RUN_DATE)
    with pytest.raises(InterruptedError):
        run_daily(
            sources,
            DEFAULT_RUN,
            target,
            approve=make_interrupting_approver("stage_orders"),
        )
    assert run.status == "failed" and get_parquet_mtimes(f"{run.folder}/stage_orders")
    with pytest.raises(FileNotFoundError):
        run.tables()

    account_mtimes = get_parquet_mtimes(f"{run.folder}/stage_accounts")
    run_daily(sources, DEFAULT_RUN, target, resume=True)
    assert (
        run.status == "ok"
        and get_parquet_mtimes(f"{run.folder}/stage_accounts") == account_mtimes
    )
    assert list(run.tables()) == list(DELIVERABLES)
    for name, df in run.tables().items():
        assert_matches_sql(df.drop("id"), messy_dir, build_deliverable_sql(name))

    published = collect_tables(run)
    mtimes = get_parquet_mtimes(target)
    run_daily(sources, DEFAULT_RUN, target, resume=True)
    assert get_parquet_mtimes(target) == mtimes

    one_day_config = replace(DEFAULT_RUN, lookback_days=1)
    with pytest.raises(InterruptedError):
        run_daily(
            sources,
            one_day_config,
            target,
            resume=True,
            approve=make_interrupting_approver("stage_addresses"),
        )
    assert (
        to_multiset(run.stored("stage_accounts").read()) != published["stage_accounts"]
    )
    assert collect_tables(run) == published
    unused_folders = run.unused_folders()
    published_dfs = [run.report(), *run.tables().values()]
    input_files = [path for df in published_dfs for path in df.inputFiles()]
    assert unused_folders and not [
        path for path in input_files for folder in unused_folders if folder in path
    ]

    run_daily(sources, DEFAULT_RUN, target)
    assert collect_tables(run) == published
    assert set(collect_as_dict(run.report(), "table_name", "attempt").values()) == {5}


def test_nothing_is_written_if_a_source_column_is_missing(spark, folder_with, target):
    folder = Path(folder_with())
    (folder / "equipment.parquet").rename(folder / "complete")
    without_model_df = spark.read.parquet(str(folder / "complete")).drop(
        "dep_equipment_model"
    )
    without_model_df.write.parquet(str(folder / "equipment.parquet"))
    with pytest.raises(
        SourceSchemaError, match="equipment.dep_equipment_model is missing"
    ):
        queries.daily_run(spark, str(folder), target=target)
    assert not Path(target).exists()


@pytest.fixture(scope="module")
def renamed_dir(tmp_path_factory, empty_dir):
    """Return a folder of source tables, each with its last column renamed."""
    folder = tmp_path_factory.mktemp("renamed")
    for path in Path(empty_dir).iterdir():
        table = pq.read_table(path)
        names = [*table.column_names[:-1], "other"]
        pq.write_table(table.rename_columns(names), folder / path.name)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in cli.QUERIES.items()
        if "target" in signature(query).parameters
    ],
)
def test_nothing_is_written_if_a_source_column_is_renamed(
    spark, renamed_dir, target, name
):
    with pytest.raises(SourceSchemaError, match="is missing"):
        cli.QUERIES[name](spark, renamed_dir, target=target)
    assert not Path(target).exists()


def test_empty_tables_are_written_with_their_schema(spark, empty_dir, target):
    report = queries.daily_run(spark, empty_dir, target=target)
    assert to_multiset(report) == to_multiset(
        (name, RUN_DATE, 0, 0, "ok") for name in DELIVERABLES
    )
    for name, df in StagedRun(spark, target, RUN_DATE).tables().items():
        assert_matches_sql(df.drop("id"), empty_dir, build_deliverable_sql(name))


def test_backfill_preserves_published_distributor_tables(spark, empty_dir, target):
    queries.daily_run(spark, empty_dir, target=target)
    report = queries.missed_runs_backfill(
        spark, empty_dir, target=target, first=RUN_DATE, last=RUN_DATE
    )
    assert {row.table_name for row in report.collect()} == set(SHIPMENT_DELIVERABLES)
    attempts = collect_as_dict(
        StagedRun(spark, target, RUN_DATE).report(), "table_name", "attempt"
    )
    assert attempts == {
        name: 1 + (name in SHIPMENT_DELIVERABLES) for name in DELIVERABLES
    }


def test_oversized_keys_are_reported_or_rejected_but_never_truncated(
    spark, folder_with, target, caplog
):
    def write_sources(customer_number):
        shipments = [make_shipment(1, customer_billto_key=1)]
        return folder_with(
            shipments=shipments, customer_sites=[site(1, customer_number)]
        )

    valid_key, long_key = "n" * 244 + "   ", "n" * 245
    accounts = StoredTable(spark, f"{target}/stage_accounts")
    report = StoredTable(spark, f"{target}/too_wide/stage_accounts")
    strict_config = replace(DEFAULT_RUN, strict_widths=True)

    assert (
        queries.stage_accounts(spark, write_sources(long_key), target=target)
        .first()
        .warehouse_id
        == long_key
    )
    assert to_multiset(report.read()) == to_multiset(
        [("warehouse_id", long_key, 245, 244, 1)]
    )
    assert "stage_accounts" in caplog.text
    queries.stage_accounts(spark, write_sources(valid_key), strict_config, target)
    assert report.read().isEmpty()
    with pytest.raises(ColumnWidthError):
        queries.stage_accounts(spark, write_sources(long_key), strict_config, target)
    assert accounts.read().first().warehouse_id == valid_key
    with pytest.raises(ColumnWidthError, match="stage_accounts.warehouse_id"):
        column_width_check(spark, write_sources(long_key), strict_config)


def test_backfill_builds_point_in_time_output_for_requested_dates_only(
    spark, messy_dir, target
):
    report = queries.missed_runs_backfill(spark, messy_dir, target=target)
    expected = []
    for run_date in (date(2024, 6, 11), date(2024, 6, 12), date(2024, 6, 13)):
        for name, df in StagedRun(spark, target, run_date).tables().items():
            sql = as_it_ran_on(build_deliverable_sql(name), run_date)
            assert_matches_sql(df.drop("id"), messy_dir, sql)
            keys = [row[DELIVERABLES[name].key] for row in df.collect()]
            expected.append((run_date, name, len(keys), len(set(keys) - {None})))
    assert to_multiset(report) == to_multiset(expected) and len(expected) == 15

    rerun_date = date(2024, 6, 12)
    other_date_mtimes = get_file_mtimes(f"{target}/run_date=2024-06-11")
    run = StagedRun(spark, target, rerun_date)
    published = collect_tables(run)
    queries.missed_runs_backfill(
        spark, messy_dir, target=target, first=rerun_date, last=rerun_date
    )
    assert collect_tables(StagedRun(spark, target, rerun_date)) == published
    assert get_file_mtimes(f"{target}/run_date=2024-06-11") == other_date_mtimes


def test_normalized_run_on_variants_matches_exact_run_on_canonical_input(
    spark, folder_with, target
):
    constants = "REP DIS PRT SVC OEM UPL EA Oracle107 OracleR12 Unknown".split()
    canonical = {constant.lower(): constant for constant in constants}
    rng = random.Random(2)

    def normalize(value):
        return value.rstrip(" ").lower() if isinstance(value, str) else value

    def canonicalize(column, text):
        """Lowercase text to match the normalized sort order, except for codes the pipeline checks."""
        is_code = re.search("agent_type|uom|unit_of_measure|source|lk_value", column)
        return (
            canonical.get(normalize(text), normalize(text))
            if is_code
            else normalize(text)
        )

    def make_variant(column, text):
        # Skip padding where it would end up inside a composite key built from untrimmed columns.
        padding = 0 if column.startswith("dc_ship_") else rng.randrange(3)
        return rng.choice([str.upper, str.lower])(normalize(text)) + " " * padding

    def map_strings(transform):
        def map_value(row, column, value):
            if isinstance(value, list):
                return [map_value(row, column, item) for item in value]
            if not isinstance(value, str) or "ß" in value:
                return value
            is_catalog_value = (row.get("lk_kind"), column) == ("catalog", "lk_value")
            return (canonicalize if is_catalog_value else transform)(column, value)

        return {
            table: [
                {name: map_value(row, name, row[name]) for name in row} for row in rows
            ]
            for table, rows in tables.items()
        }

    tables = generate_messy_tables(seed=2)
    tables["shipments"] = {
        row["fs_shipments_key"]: row for row in tables["shipments"]
    }.values()
    canonical_dir = folder_with(**map_strings(canonicalize))
    variant_dir = folder_with(**map_strings(make_variant))
    with plans_that_scale(spark):
        report = queries.daily_run_folded(spark, variant_dir, target=target)
    key_counts = collect_as_dict(report, "table_name", "key_count")
    for name, df in StagedRun(spark, target, RUN_DATE).tables().items():
        staged, (_, expected) = df.drop("id").collect(), run_sql(
            canonical_dir, build_deliverable_sql(name)
        )
        assert to_multiset(map(normalize, row) for row in staged) == to_multiset(
            map(normalize, row) for row in expected
        )
        keys = {normalize(row[DELIVERABLES[name].key]) for row in staged}
        assert key_counts[name] == len(keys - {None})


def test_cli_stages_exports_and_queries(spark, folder_with, tmp_path, capsys):
    folder = folder_with(
        shipments=[
            make_shipment(1, "2020-01-02", customer_billto_key=1, order_info_key=1)
        ],
        customer_sites=[site(1, 'n""1', customer_name='A""B')],
        order_info=[line(1, "7", job_name='Wing "A"')],
    )
    staging_dir, export_dir, settings_path = (
        str(tmp_path / name) for name in ("staged", "files", "run.json")
    )
    Path(settings_path).write_text(
        json.dumps({"asset_account_id": "OURS", "lookback_days": 1})
    )
    run_args = [
        "--source",
        folder,
        "--run-date",
        "2020-01-31",
        "--settings",
        settings_path,
    ]
    cli.main(["daily", *run_args, "--target", staging_dir, "--lookback-days", "31"])
    cli.main(
        [
            "export",
            "--staged",
            staging_dir,
            "--target",
            export_dir,
            "--run-date",
            "2020-01-31",
        ]
    )
    tables = StagedRun(spark, staging_dir, date(2020, 1, 31)).tables()

    def read_export(name):
        return read_csv(
            spark,
            StoredFiles(spark, f"{export_dir}/{name}").current(),
            tables[name].schema,
        )

    assert read_export("stage_assets").first().account_id == "OURS"
    assert read_export("stage_accounts").first().name == 'A""B'
    order = read_export("stage_orders").first()
    assert (order.job_name, order.billto_cust_warehouse_id) == ('Wing "A"', 'n""1')

    cli.main(["query", "shipment_funnel", *run_args, "--target", str(tmp_path)])
    funnel_df = StoredTable(spark, f"{tmp_path}/result").read()
    assert funnel_df.first().outcome == "before_window"
    cli.main(["list"])
    assert "shipment_funnel" in capsys.readouterr().out
