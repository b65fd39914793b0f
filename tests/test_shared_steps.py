"""Test that runs compute shared steps once and match the output of each table's standalone plan."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN
from loadbay.functions.comparison import Comparison
from loadbay.plans import daily
from loadbay.plans.deliverables import SHIPMENT_DELIVERABLES
from tests.costs import measure_input_rows
from tests.support import to_multiset, job, line, settings, make_shipment, site

UNITS = 2000


def make_linked_shipment(key, load_date, dimension_key, **columns):
    """Build a shipment that uses the same foreign key for every growing dimension table."""
    fk_columns = "order_info_key customer_billto_key customer_shipto_key job_key product_key".split()
    return make_shipment(
        key, load_date, **(dict.fromkeys(fk_columns, dimension_key) | columns)
    )


@pytest.fixture
def one_line(sources_with):
    """Build sources with many shipments on one order line, so rows read reflect shipment scans."""
    return sources_with(
        shipments=[make_linked_shipment(n, "2024-06-25", 1) for n in range(UNITS)],
        order_info=[line(1, "7")],
        customer_sites=[site(1, "c")],
        job_sites=[job(1, "elm")],
    )


@pytest.fixture
def awkward(sources_with):
    """Build synthetic sources with null, orphaned and duplicate keys and lookback boundary rows."""
    return sources_with(
        shipments=[
            *[make_linked_shipment(1, "2024-06-25", 1)] * 2,
            make_linked_shipment(2, "2024-06-20", 2),
            make_linked_shipment(3, "2024-06-30", 3),
            make_linked_shipment(4, "2024-06-25", None),
            make_linked_shipment(5, "2024-06-25", None, order_info_key=1),
            make_linked_shipment(6, "2024-06-25", 4),
            make_linked_shipment(7, "2024-06-25", 5),
            make_linked_shipment(8, "2024-06-25", 99),
            make_linked_shipment(9, "2024-06-30", 6, returned=1),
            make_linked_shipment(10, None, 6),
            make_linked_shipment(11, "2024-06-20", 1),
        ],
        order_info=[
            *[line(1, "7")] * 2,
            *map(line, range(1, 7), ["8", "A1", "a1 ", None, "", "9"]),
        ],
        customer_sites=[
            *[site(1, "c", address_key=1)] * 2,
            *map(site, range(1, 5), ["d", "K", "k ", None]),
            site(5, "old", current_row=0),
            site(6, "returned"),
        ],
        job_sites=[
            *[job(1, '"oak"', owner_name="one")] * 2,
            *map(job, range(1, 5), ["ash", "elm", "ELM", None]),
            job(5, "elm", current_row=0),
        ],
        equipment=[{"dep_equipment_product_key": key} for key in (1, 1, 2, 3, 6, None)],
        live_headers=[
            {
                "soh_source_header_id": key,
                "soh_order_number": order_number,
                "soh_active_record": 1,
            }
            for key, order_number in [(1, 7), (1, 7), (None, 8), (2, None)]
        ],
        live_lines=[
            {"sol_source_header_id": 1, "sol_line_number": 1, "sol_line_tag": "live"}
            | {"sol_active_record": 1, "sol_order_quantity_uom": "EA"}
        ],
        history_headers=[
            {"soh_sales_order_number": order_number, "soh_customer_po_number": po}
            for order_number, po in [
                ("7", "x"),
                ("7", None),
                ("A1", "po"),
                ("a1 ", "PO"),
                (None, "y"),
            ]
        ],
        history_lines=[
            {
                "sol_sales_order_number": "8",
                "sol_tagging": "old",
                "sol_unit_of_measure": "EA",
            }
        ],
    )


def assert_matches_standalone_plans(run, sources, config):
    tables = run.tables()
    for table_name, deliverable in SHIPMENT_DELIVERABLES.items():
        parent_dfs = {
            argument: tables[parent] for argument, parent in deliverable.parents.items()
        }
        standalone_df = deliverable.plan(sources, config, **parent_dfs)
        staged_rows = to_multiset(tables[table_name], *standalone_df.columns)
        assert staged_rows and staged_rows == to_multiset(standalone_df), table_name


def test_initial_load_finds_sites_jobs_and_lines_in_one_scan(spark, one_line, target):
    # One scan for sites, jobs and lines, one for products, three for assets and one for the report.
    assert (
        measure_input_rows(
            spark, lambda: daily.load_history(one_line, DEFAULT_RUN, target)
        )
        < 7 * UNITS
    )


def test_initial_load_preserves_null_and_duplicate_keys(awkward, target):
    config = replace(DEFAULT_RUN, lookback_days=daily.WHOLE_HISTORY_DAYS)
    assert_matches_standalone_plans(
        daily.load_history(awkward, config, target), awkward, config
    )


def test_backfill_scans_shipments_twice_per_run_date(spark, one_line, target):
    date_range = DEFAULT_RUN.first_of(2), DEFAULT_RUN.run_date
    rows_read = measure_input_rows(
        spark, lambda: daily.backfill(one_line, DEFAULT_RUN, target, *date_range)
    )
    # Eight scans are shared across the range. Each date adds one for assets and one for its report.
    assert rows_read < (8 + 2 * 2 + 1) * UNITS


@pytest.mark.parametrize("comparison", Comparison)
def test_backfill_matches_standalone_plans_for_each_run_date(
    awkward, target, comparison
):
    config = replace(DEFAULT_RUN, comparison=comparison)
    for run in daily.backfill(
        awkward, config, target, config.first_of(2), config.run_date
    ):
        assert_matches_standalone_plans(run, awkward, config.as_it_ran_on(run.run_date))


def test_backfill_on_pruned_sources_preserves_null_and_duplicate_keys(
    spark, awkward, target
):
    shipto_df = awkward["customer_sites"].withColumn("dcb_city", F.lit("elsewhere"))
    sources = awkward.with_tables(shipto_sites=shipto_df)
    date_range = DEFAULT_RUN.first_of(2), DEFAULT_RUN.run_date
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        runs = daily.backfill(sources, DEFAULT_RUN, target, *date_range)
    for run in runs:
        assert_matches_standalone_plans(
            run, sources, DEFAULT_RUN.as_it_ran_on(run.run_date)
        )


def run_interrupted_at_orders(sources, target, **options):
    def fail_on_orders(table_name, _):
        if table_name == "stage_orders":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        daily.run_daily(sources, DEFAULT_RUN, target, approve=fail_on_orders, **options)


def test_run_interrupted_before_assets_does_not_read_tags(
    spark, one_line, sources_with, target
):
    tags_df = sources_with(history_lines=[{"sol_sales_order_number": "7"}] * UNITS)[
        "history_lines"
    ]
    sources = one_line.with_tables(history_lines=tags_df)
    # One scan extracts the shipments, and another finds the dimension rows they reference.
    assert (
        measure_input_rows(spark, lambda: run_interrupted_at_orders(sources, target))
        < 3 * UNITS
    )


def test_resumed_run_on_pruned_sources_preserves_null_and_duplicate_keys(
    spark, awkward, target
):
    shipto_df = awkward["customer_sites"].withColumn("dcb_city", F.lit("elsewhere"))
    sources = awkward.with_tables(shipto_sites=shipto_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        run_interrupted_at_orders(sources, target)
        run = daily.run_daily(sources, DEFAULT_RUN, target, resume=True)
    assert_matches_standalone_plans(run, sources, DEFAULT_RUN)


def test_retained_extract_is_reused_and_preserves_null_and_duplicate_keys(
    awkward, target
):
    run = daily.StagedRun(awkward.spark, target, DEFAULT_RUN.run_date)
    run_interrupted_at_orders(awkward, target, keep_extract=True)
    assert run.extract(1).path not in run.unused_folders()

    extracted_tables = (
        "shipments",
        "order_info",
        "job_sites",
        "live_headers",
        "history_headers",
    )
    emptied_sources = awkward.with_tables(
        **{name: awkward[name].filter("false") for name in extracted_tables}
    )
    daily.run_daily(
        emptied_sources, DEFAULT_RUN, target, resume=True, keep_extract=True
    )
    assert_matches_standalone_plans(run, awkward, DEFAULT_RUN)
    assert run.extract(1).path in run.unused_folders()


def test_extract_is_reused_only_when_resuming_with_same_config(spark, target):
    run = daily.StagedRun(spark, target, DEFAULT_RUN.run_date)

    def record_attempt(config=DEFAULT_RUN, resume=True, keep_extract=True):
        attempt = daily._next_attempt(run, config, resume, keep_extract)
        run.attempts.add(attempt)
        return attempt.get("extract")

    assert [record_attempt(), record_attempt(), record_attempt(resume=False)] == [
        1,
        1,
        3,
    ]
    assert [record_attempt(keep_extract=False), record_attempt()] == [None, 5]
    assert record_attempt(replace(DEFAULT_RUN, lookback_days=1)) == 6
