"""Test edge cases in the staging rules against hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loadbay.config import DEFAULT_RUN, RunConfig
from loadbay.plans import channels
from loadbay.plans.accounts import account_rows
from loadbay.plans.addresses import address_rows, finish_addresses
from loadbay.plans.assets import asset_rows, extracted_assets
from loadbay.plans.deliverables import SHIPMENT_DELIVERABLES, plan_deliverables
from loadbay.plans.orders import order_rows
from loadbay.plans.shipments import eligible_shipments, with_load_day
from loadbay.sources.catalog import Sources
from loadbay.sources.scratch import materialize
from tests.physical_plans import get_executed_plan
from tests.support import (
    to_multiset,
    collect_as_dict,
    job,
    line,
    make_lookup_row,
    settings,
    make_shipment,
    site,
)


def make_channel(key, id_no, parent_id_no, agent_type="REP", **columns):
    row = {
        "key": key,
        "id_no": id_no,
        "parent_id_no": parent_id_no,
        "agent_type": agent_type,
        **columns,
    }
    return {f"dc_{name}": value for name, value in row.items()}


def live_header(number, **columns):
    row = {
        "source_header_id": number,
        "order_number": number,
        "active_record": 1,
        **columns,
    }
    return {f"soh_{name}": value for name, value in row.items()}


def make_old_header(key, number, **columns):
    row = {"header_key": key, "sales_order_number": number, **columns}
    return {f"soh_{name}": value for name, value in row.items()}


def make_live_line(header_id, tag):
    row = {"source_header_id": header_id, "line_number": 1, "line_tag": tag}
    row |= {"active_record": 1, "order_quantity_uom": "EA"}
    return {f"sol_{name}": value for name, value in row.items()}


def make_release(order_number, number, tag):
    row = {
        "sales_order_number": order_number,
        "sales_order_line_number": number,
        "tagging": tag,
    }
    return {
        f"sol_{name}": value
        for name, value in (row | {"unit_of_measure": "EA"}).items()
    }


@pytest.mark.parametrize(
    ("config", "taken"),
    [
        (RunConfig(date(2020, 1, 11)), {2, 3, 4}),
        (RunConfig(date(2020, 1, 11), lookback_days=11), {1, 2, 3, 4}),
        (RunConfig(date(2020, 1, 11), closed_window=True), {2, 3}),
    ],
)
def test_lookback_window_starts_strictly_after_midnight(sources_with, config, taken):
    load_times = [
        None,
        "2020-01-01",
        "2020-01-01 00:00:00.000001",
        "2020-01-11 23:59:59",
        "2020-01-12",
    ]
    sources = sources_with(
        shipments=[
            make_shipment(key, load_time) for key, load_time in enumerate(load_times)
        ]
    )
    assert {
        row.fs_shipments_key for row in eligible_shipments(sources, config).collect()
    } == taken


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            account_rows(Sources.from_folder(spark, small_dir), DEFAULT_RUN)
        )
    (scan,) = (
        plan_line for plan_line in plan.splitlines() if "shipments.parquet" in plan_line
    )
    assert "GreaterThan(fs_etl_load_date,2024-06-20T00:00)" in scan
    assert "EqualTo(fs_equipment,1)" in scan and "fs_serial_number" not in scan


def test_load_day_partitions_are_pruned_to_lookback_window(spark, small_dir, tmp_path):
    unpartitioned_sources = Sources.from_folder(spark, small_dir)
    writer = with_load_day(unpartitioned_sources["shipments"]).write.partitionBy(
        "load_day"
    )
    writer.parquet(str(tmp_path / "shipments.parquet"))
    # Add a deliberately corrupt file so the test fails if this partition is scanned.
    (tmp_path / "shipments.parquet/load_day=2024-06-01/broken.parquet").write_text(
        "not Parquet"
    )
    for config in (DEFAULT_RUN, DEFAULT_RUN.days_earlier(3)):
        pruned_df = eligible_shipments(
            Sources.from_folder(spark, str(tmp_path)), config
        )
        assert to_multiset(pruned_df) == to_multiset(
            eligible_shipments(unpartitioned_sources, config)
        )


def test_channel_accounts_require_parent_id_and_contacts_use_different_agent_types(
    sources_with,
):
    sources = sources_with(
        channels=[
            make_channel(1, "A", "A", region_products=["y", "x", "y", None]),
            make_channel(2, "B", "gone", "OEM"),
            make_channel(3, "C", None, ship_addr1="1 Main", ship_city="X"),
            make_channel(4, "D", "A", "UPL"),
        ],
        lookups=[
            make_lookup_row("catalog", 1, "b", code="x"),
            make_lookup_row("catalog", 2, "a", code="y"),
        ],
        channel_people=[{"per_id_no": 7, "per_dc_key": key} for key in (2, 4)],
    )
    accounts_df = channels.channel_accounts(sources, DEFAULT_RUN)
    assert to_multiset(
        accounts_df, "dc_id_no", "dc_parent_id_no", "dc_agent_type", "products"
    ) == to_multiset([("A", "", "Independent Rep", "a;b"), ("B", "gone", "OEM", None)])
    addresses_df = channels.channel_addresses(sources, DEFAULT_RUN).filter(
        "dc_id_no = 'C'"
    )
    assert collect_as_dict(addresses_df, "warehouse_id", "address_city") == {
        "D-1 MainXC": "X",
        "DCW_M_C": "X",
    }
    contacts_df = channels.channel_contacts(sources, DEFAULT_RUN)
    assert collect_as_dict(contacts_df, "warehouse_id", "status") == {"7-D": "Active"}

    custom_config = replace(
        DEFAULT_RUN, account_agent_types={"UPL": "Plant"}, account_record_type="R"
    )
    accounts_df = channels.channel_accounts(sources, custom_config)
    assert to_multiset(accounts_df, "dc_id_no", "dc_agent_type", "record_type_id") == {
        ("D", "Plant", "R"): 1
    }


def test_quotes_are_escaped_in_addresses_not_accounts_and_job_sites_are_numbered_last(
    sources_with,
):
    sources = sources_with(
        shipments=[
            make_shipment(n, customer_billto_key=n, job_key=n) for n in range(9)
        ],
        customer_sites=[
            site(n, "42", customer_name='A"B', city=f'{n}"') for n in range(9)
        ],
        job_sites=[job(n, f"{n} straße") for n in range(9)],
    )
    assert to_multiset(account_rows(sources, DEFAULT_RUN), "name") == to_multiset(
        [('A"B',)]
    )
    addresses = (
        finish_addresses(address_rows(sources, DEFAULT_RUN)).orderBy("id").collect()
    )
    assert sorted(row.city for row in addresses[:9]) == [f'{n}""' for n in range(9)]
    assert sorted((row.warehouse_id, row.address_1) for row in addresses[9:]) == [
        (f"J-{n} straße", f"{n} STRASSE") for n in range(9)
    ]


@pytest.mark.parametrize(("consistent", "quoted"), [(False, None), (True, 'J-a""b')])
def test_job_references_are_unresolved_for_nulls_stale_rows_and_by_default_quotes(
    sources_with, consistent, quoted
):
    sources = sources_with(
        shipments=[make_shipment(n, order_info_key=n, job_key=n) for n in range(4)],
        order_info=[line(n, str(n)) for n in range(4)],
        job_sites=[
            job(0, " plain "),
            job(1, 'a"b'),
            job(2, "no line 2", job_address_line2=None),
            job(3, "stale", current_row=0, owner_name="Owner"),
        ],
    )
    config = replace(DEFAULT_RUN, consistent_job_keys=consistent)
    expected = [("0", "J-plain", None), ("1", quoted, None), ("2", None, None)]
    orders = to_multiset(
        order_rows(sources, config), "so_number", "job_addr_warehouse_id", "owner_name"
    )
    assert orders == to_multiset([*expected, ("3", None, None)])
    assets = to_multiset(
        asset_rows(sources, config),
        "so_number",
        "job_address_warehouse_id",
        "owner_name",
    )
    assert assets == to_multiset([*expected, ("3", None, "Owner")])


def test_returns_stage_only_products_and_assets_do_not_require_orders(sources_with):
    dimension_keys = dict.fromkeys(
        ["order_info_key", "customer_billto_key", "job_key", "product_key"], 1
    )
    sources = sources_with(
        shipments=[
            make_shipment(1, returned=1, **dimension_keys),
            make_shipment(2, order_info_key=99),
        ],
        order_info=[line(1, "7")],
        customer_sites=[site(1, "42")],
        job_sites=[job(1, "a")],
        equipment=[{"dep_equipment_product_key": 1}],
    )
    tables = plan_deliverables(sources, DEFAULT_RUN, SHIPMENT_DELIVERABLES)
    assert [name for name, df in tables.items() if df.count()] == [
        "stage_products",
        "stage_assets",
    ]
    assert collect_as_dict(
        tables["stage_assets"], "shipments_key", "order_warehouse_id"
    ) == {"2": None}


def test_live_header_fields_take_precedence_unless_null(sources_with):
    order_numbers = ["1", "2", "3", "4", "007"]
    sources = sources_with(
        shipments=[make_shipment(n, order_info_key=n) for n in range(5)],
        order_info=[
            line(n, order_number) for n, order_number in enumerate(order_numbers)
        ],
        live_headers=[
            live_header(1, cust_po_number="L", entered_date=datetime(2020, 1, 2, 13)),
            live_header(2),
            live_header(3, cust_po_number=""),
            live_header(4, cust_po_number="inactive", active_record=0),
            live_header(7, cust_po_number="not 007"),
        ],
        history_headers=[
            make_old_header(n, str(n), customer_po_number="H") for n in (1, 2, 3)
        ],
    )
    orders_df = order_rows(sources, DEFAULT_RUN)
    assert to_multiset(
        orders_df, "so_number", "customer_po", "source_system", "order_entry_date"
    ) == to_multiset(
        [
            ("1", "L", "1", "2020-01-02"),
            ("2", "H", "1", None),
            ("3", "", "1", None),
            ("4", None, "2", None),
            ("007", None, "2", None),
        ]
    )


def test_order_max_aggregates_are_per_column_and_lexicographic(sources_with):
    sources = sources_with(
        shipments=[
            make_shipment(1, order_info_key=1, sales_channel_personnel_key=9),
            make_shipment(2, order_info_key=2, sales_channel_personnel_key=10),
            make_shipment(
                3,
                order_info_key=2,
                sales_channel_personnel_key=0,
                sales_channel_office_key=1,
            ),
        ],
        order_info=[line(1, "7", job_name="A"), line(2, "7", job_name="B")],
        lookups=[
            make_lookup_row("office", 1, "Unknown"),
            *(make_lookup_row("rep", n, "5", person_id=n) for n in (0, 9, 10)),
        ],
    )
    columns = ("sales_office_number", "sales_rep_number", "sales_rep_key", "job_name")
    assert to_multiset(order_rows(sources, DEFAULT_RUN), *columns) == to_multiset(
        [(None, "9", "9-5", "B"), ("", "0", "", "B")]
    )


def test_long_line_number_matches_only_null_wildcard(sources_with):
    sources = sources_with(
        shipments=[make_shipment(n, order_info_key=n) for n in (1, 2)],
        order_info=[line(1, "7", "1"), line(2, "7", "12345")],
        history_lines=[
            make_release("7", "0001.0001", "first"),
            make_release("7", "1234.0001", "cut"),
            make_release("7", None, "any"),
        ],
    )
    assert to_multiset(
        extracted_assets(sources, DEFAULT_RUN), "so_line_number", "tag"
    ) == to_multiset([("1", "first"), ("1", "any"), ("12345", "any")])


def test_history_tag_is_considered_only_when_a_live_tag_is_null(sources_with):
    product_keys = {1: -1, 2: -12, 3: 21, 4: None}
    sources = sources_with(
        shipments=[
            make_shipment(n, order_info_key=n, product_key=key)
            for n, key in product_keys.items()
        ],
        order_info=[line(n, str(n)) for n in product_keys],
        history_lines=[make_release(str(n), "0001.0001", "Z") for n in product_keys],
        live_headers=[
            *map(live_header, (1, 2, 4)),
            live_header(4, source_header_id=40),
        ],
        live_lines=[
            make_live_line(1, "A"),
            make_live_line(2, "A"),
            make_live_line(2, None),
            make_live_line(4, "A"),
        ],
    )
    assert to_multiset(
        asset_rows(sources, DEFAULT_RUN), "so_number", "tag", "product_key"
    ) == to_multiset(
        [("1", "A", ""), ("2", "Z", "2"), ("3", "Z", "21"), ("4", "Z", None)]
    )


def test_large_order_avoids_join_fanout_on_releases_and_headers(spark, sources_with):
    row_count = 100_000
    seed_sources = sources_with(
        shipments=[make_shipment(0)],
        order_info=[line(0, "7")],
        history_lines=[make_release("7", None, None)],
        history_headers=[make_old_header(0, "7")],
        live_headers=[live_header(7)],
        live_lines=[make_live_line(7, None)],
    )

    def replicate_rows(table_name, *unique_columns):
        df = seed_sources[table_name].withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(row_count)))
        )
        dtypes = dict(df.dtypes)
        numbered_df = df.withColumns(
            {name: F.col("n").cast(dtypes[name]) for name in unique_columns}
        )
        return materialize(numbered_df.drop("n"))

    sources = seed_sources.with_tables(
        shipments=replicate_rows("shipments", "fs_shipments_key", "fs_order_info_key"),
        order_info=replicate_rows("order_info", "doi_order_info_key", "doi_job_name"),
        history_lines=replicate_rows("history_lines", "sol_tagging"),
        history_headers=replicate_rows(
            "history_headers", "soh_header_key", "soh_customer_po_number"
        ),
        live_headers=replicate_rows(
            "live_headers", "soh_source_header_id", "soh_cust_po_number"
        ),
        live_lines=replicate_rows("live_lines", "sol_source_header_id"),
    )
    assert to_multiset(
        order_rows(sources, DEFAULT_RUN).groupBy("job_name").count()
    ) == {("99999", row_count): 1}
    assert to_multiset(asset_rows(sources, DEFAULT_RUN).groupBy("tag").count()) == {
        ("99999", row_count): 1
    }
