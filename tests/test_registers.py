from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN
from loadbay.plans.daily import StagedRun, run_daily
from loadbay.plans.deliverables import DELIVERABLES, SHIPMENT_DELIVERABLES
from loadbay.registers import queries
from loadbay.registers.accounts import AccountRegister
from loadbay.registers.addresses import AddressRegister
from loadbay.registers.assets import AssetRegister
from loadbay.registers.changes import diff_rows, rows_to_upload
from loadbay.registers.ship_days import ShipDaySummary
from loadbay.sources.catalog import Sources
from tests.costs import incompressible_text, measure_shuffle_bytes
from tests.physical_plans import get_executed_plan, plans_that_scale
from tests.support import (
    as_it_ran_on,
    to_multiset,
    collect_as_dict,
    build_deliverable_sql,
    get_file_mtimes,
    line,
    make_lookup_row,
    run_sql,
    settings,
    make_shipment,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


def test_account_upsert_is_idempotent_and_atomic_and_quarantines_null_keys(
    spark, target
):
    def make_accounts(*rows):
        blank_columns = dict.fromkeys(
            ["phone", "phone2", "email", "source_system"], F.lit("")
        )
        return spark.createDataFrame(
            rows, "warehouse_id string, name string"
        ).withColumns(blank_columns)

    def read_accounts():
        return to_multiset(
            register.read(), "warehouse_id", "name", "first_run", "last_run"
        )

    register = AccountRegister(spark, target)
    first_df = make_accounts(
        ("1", "old"), ("2", "a"), ("2", "b"), ("2", None), (None, "no key")
    )
    second_df = make_accounts(("1", None), ("3", "new"))
    expected = to_multiset(
        [
            ("1", None, MONDAY, TUESDAY),
            ("2", "b", MONDAY, MONDAY),
            ("3", "new", TUESDAY, TUESDAY),
        ]
    )
    register.upsert(first_df, MONDAY)
    for accounts_df, run_date in [
        (second_df, TUESDAY),
        (second_df, TUESDAY),
        (first_df, MONDAY),
    ]:
        register.upsert(accounts_df, run_date)
        assert read_accounts() == expected
    assert to_multiset(register.quarantine.read(), "name", "run_date") == to_multiset(
        [("no key", MONDAY)]
    )

    failing_df = second_df.withColumn(
        "name", F.raise_error(F.lit("stop")).cast("string")
    )
    with pytest.raises(PySparkException):
        register.upsert(failing_df, date(2024, 6, 5))
    assert read_accounts() == expected


def test_address_ids_are_consecutive_and_stable_across_appends(spark, target):
    def make_addresses(*keys):
        rows = [(key, "1" if key and key.startswith("J-") else "0") for key in keys]
        return spark.createDataFrame(
            rows, "warehouse_id string, equipment_address string"
        )

    register = AddressRegister(spark, target)
    register.append(make_addresses("J-a", "9", "9", None), MONDAY)
    initial_mtimes = get_file_mtimes(target)
    for _ in range(2):
        register.append(make_addresses("J-A", "J-a", "1"), TUESDAY)
        assert to_multiset(
            register.read(), "id", "warehouse_id", "first_run"
        ) == to_multiset(
            [
                (1, "9", MONDAY),
                (2, "J-a", MONDAY),
                (3, "1", TUESDAY),
                (4, "J-A", TUESDAY),
            ]
        )
    assert initial_mtimes.items() <= get_file_mtimes(target).items()


def test_replayed_batch_does_not_restore_returned_assets(spark, sources_with, target):
    def make_batch(*rows):
        return sources_with(shipments=list(rows))["shipments"]

    initial_df = make_batch(
        *(make_shipment(n, "2024-06-01", serial_number=f"s{n}") for n in (1, 2, 3))
    )
    updates_df = make_batch(
        make_shipment(4, "2024-06-02", serial_number="s1", returned=1),
        make_shipment(5, "2024-06-02", serial_number="s2", returned=1),
        make_shipment(6, "2024-06-02", serial_number="s2"),
        make_shipment(7, "2024-06-02", serial_number="Unknown"),
    )
    register = AssetRegister(spark, target)
    register.merge(initial_df)
    for batch_df in (updates_df, initial_df, updates_df):
        register.merge(batch_df)
        assert collect_as_dict(
            register.read(), "fs_serial_number", "fs_shipments_key"
        ) == {"s2": 6, "s3": 3}


def test_refresh_writes_only_affected_ship_date_partitions(spark, folder_with, target):
    source_dir = folder_with(
        lookups=[
            make_lookup_row("date", 1, "3/1/2024"),
            make_lookup_row("date", 2, "3/2/2024"),
        ],
        shipments=[
            make_shipment(1, "2024-03-03", shipdate_key=1),
            make_shipment(2, "2024-03-03", shipdate_key=2),
            make_shipment(3, "2024-06-22", shipdate_key=2),
            make_shipment(4, "2024-06-29", shipdate_key=2),
            make_shipment(5, "2024-06-29"),
        ],
    )
    expected = {date(2024, 3, 1): 1, date(2024, 3, 2): 3, None: 1}
    for _ in range(2):
        summary_df = queries.ship_day_refresh(spark, source_dir, target=target)
        assert collect_as_dict(summary_df, "ship_date", "shipment_count") == expected
    file_counts = Counter(
        path.parent.name
        for path in get_file_mtimes(target)
        if path.suffix == ".parquet"
    )
    assert (
        file_counts["ship_date=2024-03-01"],
        file_counts["ship_date=2024-03-02"],
    ) == (1, 3)
    assert (
        ShipDaySummary(spark, target).table.read(days=[date(2024, 3, 2)]).count() == 1
    )


def test_repeated_refreshes_do_not_scan_or_rewrite_unaffected_ship_dates(
    spark, sources_with, target
):
    sources = sources_with(
        lookups=[
            make_lookup_row("date", 1, "3/1/2024"),
            make_lookup_row("date", 2, "3/2/2024"),
        ],
        shipments=[
            make_shipment(1, "2024-03-03", shipdate_key=1),
            make_shipment(2, shipdate_key=2),
        ],
    )
    summary = ShipDaySummary(spark, target)
    unaffected_dates = [date(2024, 3, 1)]
    summary.rebuild(sources)
    initial_rows = to_multiset(summary.read())
    initial_files = summary.table.read(days=unaffected_dates).inputFiles()
    with plans_that_scale(spark) as written_dfs:
        summary.refresh(sources, DEFAULT_RUN)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert "EqualTo(fs_shipdate_key,2)" in get_executed_plan(written_dfs[-1])
    for _ in range(39):
        summary.refresh(sources, DEFAULT_RUN)
    assert summary.table.read(days=unaffected_dates).inputFiles() == initial_files
    assert to_multiset(summary.read()) == initial_rows


def compute_expected_changes(source_dir, table_name):
    """Return the expected diff between two daily runs of a deliverable, and the rows to upload."""
    (columns, before), (_, after) = (
        run_sql(source_dir, as_it_ran_on(build_deliverable_sql(table_name), run_date))
        for run_date in ("2024-06-29", "2024-06-30")
    )
    key_index = [column for column, _ in columns].index(DELIVERABLES[table_name].key)
    changes, upload_rows = [], []
    for key in {row[key_index] for row in before + after}:
        old, new = (
            {row for row in rows if row[key_index] == key} for rows in (before, after)
        )
        conditions = {
            "added": not old,
            "expired": not new,
            "unchanged": old == new,
            "changed": True,
        }
        change_type = next(
            change_type for change_type, applies in conditions.items() if applies
        )
        key_text = key if key is None else str(key)
        changes.append(
            (key_text, change_type, len(old), len(new), len(new - old), len(old - new))
        )
        upload_rows += new if old != new else []
    return to_multiset(changes), to_multiset(upload_rows)


def read_upload_rows(spark, target, table_name):
    run = StagedRun(spark, target, DEFAULT_RUN.run_date)
    return to_multiset(run.stored(f"upload/{table_name}").read().drop("id"))


def test_staging_changes_match_diff_of_consecutive_runs(spark, messy_dir, target):
    changes = queries.staging_changes(spark, messy_dir, target=target).collect()
    for table_name in SHIPMENT_DELIVERABLES:
        actual = to_multiset(row[1:] for row in changes if row.table_name == table_name)
        assert (
            actual,
            read_upload_rows(spark, target, table_name),
        ) == compute_expected_changes(messy_dir, table_name)


def test_order_changes_reuse_stored_previous_run(spark, messy_dir, target):
    expected_changes, expected_upload = compute_expected_changes(
        messy_dir, "stage_orders"
    )
    with plans_that_scale(spark):
        assert (
            to_multiset(queries.order_changes(spark, messy_dir, target=target))
            == expected_changes
        )
    assert read_upload_rows(spark, target, "stage_orders") == expected_upload

    previous_run_mtimes = get_file_mtimes(f"{target}/run_date=2024-06-29")
    assert (
        to_multiset(queries.order_changes(spark, messy_dir, target=target))
        == expected_changes
    )
    assert get_file_mtimes(f"{target}/run_date=2024-06-29") == previous_run_mtimes


def test_order_changes_ignore_failed_and_differently_configured_runs(
    spark, folder_with, target
):
    source_dir = folder_with(
        shipments=[
            make_shipment(1, "2024-06-30", order_info_key=1),
            make_shipment(2, order_info_key=2),
        ],
        order_info=[line(1, "new"), line(2, "old")],
    )
    sources = Sources.from_folder(spark, source_dir)
    previous_date = date(2024, 6, 29)

    def fail_on_assets(table_name, _):
        if table_name == "stage_assets":
            raise InterruptedError

    run_daily(sources, replace(DEFAULT_RUN, run_date=previous_date), target)
    sources_without_lines = sources.with_tables(
        order_info=sources["order_info"].filter("false")
    )
    with pytest.raises(InterruptedError):
        run_daily(
            sources_without_lines,
            DEFAULT_RUN.days_earlier(1),
            target,
            approve=fail_on_assets,
        )
    queries.order_changes(
        spark, source_dir, replace(DEFAULT_RUN, lookback_days=1), target
    )
    changes_df = queries.order_changes(spark, source_dir, target=target)
    assert collect_as_dict(changes_df, "warehouse_id", "change_type") == {
        "new": "added",
        "old": "unchanged",
    }


def test_diff_rows_detects_all_change_types(spark):
    def make_orders(*rows):
        return spark.createDataFrame(rows, "warehouse_id string, customer_po string")

    before_df = make_orders(("gone", "x"), ("same", None), (None, None), (None, "kept"))
    after_df = make_orders(("new", "x"), ("same", None), (None, ""), (None, "kept"))
    changes_df = diff_rows(before_df, after_df, "warehouse_id")
    assert to_multiset(changes_df) == to_multiset(
        [
            ("gone", "expired", 1, 0, 0, 1),
            ("new", "added", 0, 1, 1, 0),
            ("same", "unchanged", 1, 1, 0, 0),
            (None, "changed", 2, 2, 1, 1),
        ]
    )
    upload_df = rows_to_upload(after_df, changes_df, "warehouse_id")
    assert to_multiset(upload_df) == to_multiset(
        [("new", "x"), (None, ""), (None, "kept")]
    )


def test_unchanged_row_payloads_are_not_shuffled(spark):
    def make_snapshot(num_changed):
        rows = [
            (
                incompressible_text(n, 16),
                "" if n < num_changed else incompressible_text(n),
            )
            for n in range(4000)
        ]
        return spark.createDataFrame(rows, "key string, note string")

    before_df = make_snapshot(0)
    after_df = make_snapshot(2000)

    def check_upload_rows():
        upload_df = rows_to_upload(
            after_df, diff_rows(before_df, after_df, "key"), "key"
        )
        assert to_multiset(upload_df) == to_multiset(
            (incompressible_text(n, 16), "") for n in range(2000)
        )

    assert measure_shuffle_bytes(spark, check_upload_rows) < 0.5 * 2000 * 2000


def test_diff_rows_detects_text_moved_between_columns(spark):
    schema = "key int, one string, other string"
    before_df = spark.createDataFrame(
        [(1, "ab", ""), (2, "a", None), (3, None, "")], schema
    )
    after_df = spark.createDataFrame(
        [(1, "a", "b"), (2, None, "a"), (3, "-", "")], schema
    )
    assert to_multiset(diff_rows(before_df, after_df, "key"), "change_type") == {
        ("changed",): 3
    }
