"""Test streaming jobs against brute-force references with out-of-order and duplicate input."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadbay import cli, streaming
from loadbay.config import DEFAULT_RUN
from loadbay.expected import load_expected_sql
from loadbay.sources.catalog import Sources
from loadbay.sources.schemas import SOURCE_SCHEMAS
from tests.costs import measure_shuffle_and_output_bytes, incompressible_text
from tests.messy import generate_messy_tables
from tests.physical_plans import plans_that_scale
from tests.support import (
    to_multiset,
    collect_as_dict,
    job,
    line,
    run_sql,
    make_shipment,
    write_rows,
)

TABLES = generate_messy_tables(seed=1)
SHIPMENTS = list({row["fs_shipments_key"]: row for row in TABLES["shipments"]}.values())
LOAD_DATE_COLUMN = "fs_etl_load_date"
DATED_SHIPMENTS = sorted(
    (row for row in SHIPMENTS if row[LOAD_DATE_COLUMN]),
    key=lambda row: row[LOAD_DATE_COLUMN],
)
SHIPPED_EQUIPMENT = [
    row
    for row in DATED_SHIPMENTS
    if (row["fs_equipment"], row["fs_returned"]) == (1, 0)
]


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups.items()


def landed(_):
    for row in SHIPMENTS:
        values = (row[name] for name in SOURCE_SCHEMAS["shipments"].names)
        yield *values, row[LOAD_DATE_COLUMN] and row[LOAD_DATE_COLUMN].date()


def accounts(folder):
    account_by_site = {
        row[0]: row[1:]
        for row in run_sql(folder, load_expected_sql("site_accounts"))[1]
    }
    recent_shipments = (
        row
        for row in SHIPPED_EQUIPMENT
        if row[LOAD_DATE_COLUMN].isoformat() > "2024-06-20T00:00:00"
    )
    for account, rows in group_rows(
        recent_shipments, lambda row: account_by_site.get(row["fs_customer_billto_key"])
    ):
        if account:
            yield *account, rows[0][LOAD_DATE_COLUMN], rows[-1][LOAD_DATE_COLUMN], len(
                rows
            )


def headers(_):
    columns = "header_key order_entry_date customer_po_number sales_office_po_number job_number"
    for order_number, rows in group_rows(
        TABLES["history_headers"], lambda r: r["soh_sales_order_number"]
    ):
        if order_number is not None:
            latest = max(rows, key=lambda row: row["soh_header_key"])
            yield order_number, *(
                latest[f"soh_{name}"] for name in columns.split()
            ), len(rows)


def hours(_):
    def get_hour_and_source(row):
        source = "2" if row["fs_fact_source"] is None else row["fs_fact_source"]
        return row[LOAD_DATE_COLUMN].replace(minute=0, second=0, microsecond=0), source

    dimension_keys = (
        "fs_order_info_key",
        "fs_customer_billto_key",
        "fs_job_key",
        "fs_product_key",
    )
    for group_key, rows in group_rows(DATED_SHIPMENTS, get_hour_and_source):
        missing_key_count = sum(
            any(row[key] in (None, -1) for key in dimension_keys) for row in rows
        )
        return_count = sum(row["fs_returned"] == 1 for row in rows)
        yield *group_key, len(rows), sum(
            row in SHIPPED_EQUIPMENT for row in rows
        ), return_count, missing_key_count


def waves(_):
    order_number_by_key = {
        r["doi_order_info_key"]: r["doi_sales_order_number"]
        for r in TABLES["order_info"]
    }
    for order_number, rows in group_rows(
        SHIPPED_EQUIPMENT, lambda row: order_number_by_key.get(row["fs_order_info_key"])
    ):
        sessions = []
        for row in rows if order_number is not None else ():
            if not sessions or row[LOAD_DATE_COLUMN] - sessions[-1][-1][
                LOAD_DATE_COLUMN
            ] > timedelta(hours=24):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            quantity = sum(row["fs_quantity"] or 0 for row in session)
            yield order_number, session[0][LOAD_DATE_COLUMN], session[-1][
                LOAD_DATE_COLUMN
            ], len(session), quantity


def matches(_):
    for return_row in DATED_SHIPMENTS:
        serial = return_row["fs_serial_number"]
        if return_row["fs_equipment"] == return_row[
            "fs_returned"
        ] == 1 and serial not in (None, "", "Unknown"):
            for shipment_row in SHIPPED_EQUIPMENT:
                elapsed = return_row[LOAD_DATE_COLUMN] - shipment_row[LOAD_DATE_COLUMN]
                if shipment_row["fs_serial_number"] == serial and timedelta(
                    0
                ) <= elapsed <= timedelta(30):
                    keys = (
                        return_row["fs_shipments_key"],
                        shipment_row["fs_shipments_key"],
                    )
                    yield *keys, serial, return_row[LOAD_DATE_COLUMN], shipment_row[
                        LOAD_DATE_COLUMN
                    ]


REFERENCE_IMPLEMENTATIONS = {
    streaming.ShipmentIngest: landed,
    streaming.AccountUpsert: accounts,
    streaming.OrderRefresh: lambda folder: run_sql(
        folder, load_expected_sql("stage_orders")
    )[1],
    streaming.AssetEnrich: lambda folder: run_sql(
        folder, load_expected_sql("asset_extract")
    )[1],
    streaming.HeaderUpsert: headers,
    streaming.LoadMonitor: hours,
    streaming.OrderWaves: waves,
    streaming.ReturnMatches: matches,
}


@pytest.fixture
def feed(sources_with):
    """Return a helper that runs a job on one micro-batch of shipments without starting a stream."""
    return lambda stream_job, *rows: stream_job.apply(
        stream_job.select(sources_with(shipments=list(rows))["shipments"])
    )


@pytest.mark.parametrize("job_type", REFERENCE_IMPLEMENTATIONS)
def test_results_are_unaffected_by_arrival_order_duplicates_and_restart(
    spark, messy_dir, tmp_path, job_type
):
    table_name = job_type.arriving_table
    inbox = tmp_path / "inbox"
    target = str(tmp_path / "target")
    rows = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
    before_restart = [rows[0::3]]
    after_restart = [rows[1::3] + rows[0::6], rows[2::3] + rows[1::9]]
    with plans_that_scale(spark):
        for run_index, batches in enumerate([before_restart, after_restart]):
            for batch_index, batch in enumerate(batches):
                write_rows(
                    inbox / f"{run_index}-{batch_index}.parquet", table_name, batch
                )
            stream_job = job_type(
                Sources.from_folder(spark, messy_dir), DEFAULT_RUN, target
            )
            stream_df = streaming.read_arrivals(
                spark, str(inbox), table_name, files_per_batch=1
            )
            stream_job.start(stream_df).awaitTermination()

    expected = to_multiset(REFERENCE_IMPLEMENTATIONS[job_type](messy_dir))
    assert stream_job.table.version == 3
    assert expected and to_multiset(stream_job.read()) == expected
    if job_type is streaming.HeaderUpsert:
        expected_quarantined = [
            (r["soh_header_key"],) for r in rows if r["soh_sales_order_number"] is None
        ]
        assert expected_quarantined and to_multiset(
            stream_job.quarantine.read(), "soh_header_key"
        ) == to_multiset(expected_quarantined)


def test_rows_are_counted_exactly_once_after_failure_between_ledger_and_table_commits(
    sources_with, feed, target
):
    class FailingLoadMonitor(streaming.LoadMonitor):
        def absorb(self, new_df, **metadata):
            raise InterruptedError

    job_args = sources_with(), DEFAULT_RUN, target
    feed(streaming.LoadMonitor(*job_args), make_shipment(1))
    with pytest.raises(InterruptedError):
        feed(FailingLoadMonitor(*job_args), make_shipment(1), make_shipment(2))
    restarted_job = streaming.LoadMonitor(*job_args)
    assert restarted_job.read().first().shipment_count == 1
    for _ in range(2):
        feed(restarted_job, make_shipment(1), make_shipment(2))
        assert to_multiset(restarted_job.read(), "shipment_count") == to_multiset(
            [(2,)]
        )


def test_late_row_merges_two_session_windows(sources_with, feed, target):
    def make_order_shipment(key, load_time):
        return make_shipment(key, load_time, order_info_key=1)

    waves_job = streaming.OrderWaves(
        sources_with(order_info=[line(1, "7")]), DEFAULT_RUN, target
    )
    feed(
        waves_job,
        make_order_shipment(1, "2024-03-09 12:00"),
        make_order_shipment(2, "2024-03-11 12:00"),
    )
    assert waves_job.read().count() == 2
    feed(
        waves_job,
        make_order_shipment(3, "2024-03-10 12:00"),
        make_order_shipment(4, "2024-03-12 12:00:00.000001"),
    )
    assert to_multiset(waves_job.read(), "shipment_count") == to_multiset([(3,), (1,)])


def test_returns_match_shipments_within_thirty_days_regardless_of_arrival_order(
    sources_with, feed, target
):
    def make_event(key, load_time, returned=0):
        return make_shipment(key, load_time, serial_number="s", returned=returned)

    returns_job = streaming.ReturnMatches(sources_with(), DEFAULT_RUN, target)
    feed(
        returns_job,
        make_event(1, "2024-03-01 12:00"),
        make_event(2, "2024-05-31 12:00", returned=1),
    )
    feed(returns_job)
    feed(
        returns_job,
        make_event(3, "2024-03-31 12:00", returned=1),
        make_event(4, "2024-05-01 12:00"),
        make_event(5, "2024-05-01 11:59:59.999999"),
    )
    assert collect_as_dict(returns_job.read(), "return_key", "shipment_key") == {
        3: 1,
        2: 4,
    }


def test_later_shipment_resolves_job_reference_of_earlier_order(
    sources_with, feed, target
):
    sources = sources_with(
        order_info=[line(1, "7")], job_sites=[job(1, 'a""b'), job(2, 'a"b')]
    )
    refresh_job = streaming.OrderRefresh(sources, DEFAULT_RUN, target)
    feed(refresh_job, make_shipment(1, order_info_key=1, job_key=1))
    assert collect_as_dict(
        refresh_job.read(), "so_number", "job_addr_warehouse_id"
    ) == {"7": None}
    feed(refresh_job, make_shipment(2, job_key=2))
    assert collect_as_dict(
        refresh_job.read(), "so_number", "job_addr_warehouse_id"
    ) == {"7": 'J-a""""b'}


def test_cli_ingests_shipments_partitioned_by_load_day(
    spark, empty_dir, tmp_path, target
):
    write_rows(
        tmp_path / "inbox/today/1.parquet",
        "shipments",
        [make_shipment(1), make_shipment(2, None)],
    )
    run_args = ["--source", empty_dir, "--target", target, "--run-date", "2024-06-30"]
    cli.main(["stream", "shipments", "--inbox", str(tmp_path / "inbox"), *run_args])
    partitions = {path.parent.name for path in Path(target, "table").rglob("*.parquet")}
    assert partitions == {"load_day=2024-06-25", "load_day=__HIVE_DEFAULT_PARTITION__"}


def test_stream_compacts_small_folders_when_configured(
    spark, sources_with, tmp_path, target
):
    for key in range(4):
        write_rows(
            tmp_path / f"inbox/{key}.parquet",
            "shipments",
            [make_shipment(key), make_shipment(0)],
        )
    monitor_job = streaming.LoadMonitor(sources_with(), DEFAULT_RUN, target)
    stream_df = streaming.read_arrivals(
        spark, f"{tmp_path}/inbox", "shipments", files_per_batch=1
    )
    monitor_job.start(stream_df, compact_every=2).awaitTermination()
    assert to_multiset(monitor_job.read(), "shipment_count") == to_multiset([(4,)])
    for table in monitor_job.stored_tables():
        assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_stream_allows_empty_inbox_but_rejects_schema_mismatch(
    spark, sources_with, tmp_path, target
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    ingest_job = streaming.ShipmentIngest(sources_with(), DEFAULT_RUN, target)
    stream_df = streaming.read_arrivals(spark, str(inbox), "shipments")
    ingest_job.start(stream_df).awaitTermination()
    write_rows(inbox / "lines.parquet", "order_info", [line(1, "7")])
    with pytest.raises(StreamingQueryException, match="fs_shipments_key is missing"):
        ingest_job.start(stream_df).awaitTermination()
    assert ingest_job.table.version == 0


def test_column_renamed_mid_stream_causes_no_data_loss(
    spark, sources_with, tmp_path, target
):
    late_file = tmp_path / "inbox/second [1].parquet"
    write_rows(
        tmp_path / "inbox/first.parquet",
        "shipments",
        [make_shipment(1, order_info_key=1)],
    )
    write_rows(
        tmp_path / "sound.parquet", "shipments", [make_shipment(2, order_info_key=1)]
    )
    valid_table = pq.read_table(tmp_path / "sound.parquet")
    pq.write_table(
        valid_table.rename_columns({"fs_returned": "is_return"}),
        tmp_path / "renamed.parquet",
    )

    waves_job = streaming.OrderWaves(
        sources_with(order_info=[line(1, "7")]), DEFAULT_RUN, target
    )
    stream_df = streaming.read_arrivals(spark, str(late_file.parent), "shipments")
    query = waves_job.start(stream_df, every="1 second")
    try:
        query.processAllAvailable()
        assert len(query.lastProgress["sources"]) == 1
        (tmp_path / "renamed.parquet").rename(late_file)
        with pytest.raises(
            StreamingQueryException, match="second.*fs_returned is missing"
        ):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert waves_job.ledger.version == 1

    pq.write_table(valid_table, late_file)
    waves_job.start(stream_df).awaitTermination()
    assert to_multiset(waves_job.read(), "shipment_count") == to_multiset([(2,)])


def test_order_refresh_avoids_shuffling_or_writing_unit_level_data(
    spark, sources_with, target
):
    shipments = [
        make_shipment(n, order_info_key=1, serial_number=incompressible_text(n))
        for n in range(1000)
    ]
    sources = sources_with(shipments=shipments, order_info=[line(1, "7")])
    refresh_job = streaming.OrderRefresh(sources, DEFAULT_RUN, target)
    total_bytes = measure_shuffle_and_output_bytes(
        spark, lambda: refresh_job.absorb(refresh_job.select(sources["shipments"]))
    )
    assert total_bytes < 0.2 * 1000 * 2000
    assert to_multiset(refresh_job.read(), "so_number") == to_multiset([("7",)])
