import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from loadbay.exchange import queries
from loadbay.exchange.exports import build_order_batches
from loadbay.exchange.imports import load_shipment_files
from loadbay.plans.daily import StagedRun
from loadbay.sources.schemas import SOURCE_SCHEMAS
from loadbay.sources.stored import StoredFiles
from tests.physical_plans import plans_that_scale
from tests.support import (
    to_multiset,
    collect_as_dict,
    build_deliverable_sql,
    line,
    make_lookup_row,
    run_sql,
    make_shipment,
)

ORDER_ID_COLUMN = "order_warehouse_id"


def read_export_lines(spark, export_path, suffix):
    files = Path(StoredFiles(spark, export_path).current()).glob(f"*.{suffix}")
    return [text for path in files for text in path.read_text("utf-8").splitlines()]


def test_csv_export_escapes_quotes_once_and_overwrites_previous_export(
    spark, folder_with, target
):
    queries.asset_csv_export(
        spark, folder_with(shipments=[make_shipment(9)]), target=target
    )
    source_dir = folder_with(
        shipments=[
            make_shipment(1, serial_number='4" \\,', shipdate_key=1, code_string_key=1)
        ],
        lookups=[
            make_lookup_row("date", 1, "6/9/2024"),
            make_lookup_row("code_string", 1, ""),
        ],
    )
    (asset,) = queries.asset_csv_export(spark, source_dir, target=target).collect()
    header, record = read_export_lines(spark, target, "csv")
    assert header.startswith("serial_number,ship_date,account_id,code_string,")
    assert record.startswith('"4"" \\,",2024-06-09,ASSET_ACCOUNT,"",,')
    assert (asset.serial_number, asset.code_string, asset.tag) == ('4" \\,', "", None)


def test_json_export_nests_assets_by_order_and_separates_unmatched(
    spark, folder_with, target
):
    serials = {1: "b", 2: "a", 3: "b", 4: None}
    source_dir = folder_with(
        shipments=[
            *(
                make_shipment(n, order_info_key=1, serial_number=serial)
                for n, serial in serials.items()
            ),
            make_shipment(5),
        ],
        order_info=[line(1, "7")],
    )
    queries.order_asset_documents(spark, source_dir, target=target)
    (document,) = map(json.loads, read_export_lines(spark, f"{target}/orders", "json"))
    assert document == {
        "order_warehouse_id": "7",
        "asset_count": 4,
        "first_ship_date": None,
        "last_ship_date": None,
        "serial_numbers": ["a", "b", "b"],
        "tags": [],
    }
    (unmatched_asset,) = map(
        json.loads, read_export_lines(spark, f"{target}/assets_without_order", "json")
    )
    assert unmatched_asset["shipments_key"] == "5"


def test_batches_contain_each_order_asset_exactly_once(spark, messy_dir):
    with plans_that_scale(spark):
        batches = queries.order_asset_batches(spark, messy_dir, batch_size=3).collect()
    columns, assets = run_sql(messy_dir, build_deliverable_sql("stage_assets"))
    flattened_rows = (
        row.asDict() | asset.asDict() for row in batches for asset in row.assets
    )
    expected_rows = (
        row
        for row in assets
        if row[columns.index((ORDER_ID_COLUMN, "string"))] is not None
    )
    assert to_multiset(
        [row[name] for name, _ in columns] for row in flattened_rows
    ) == to_multiset(expected_rows)
    assert max(len(row.assets) for row in batches) == 3


def test_large_order_is_split_into_nearly_full_batches(spark):
    order_id_expr = f"if(id < 10, 'small', 'huge') AS {ORDER_ID_COLUMN}"
    assets_df = spark.range(20_010).selectExpr(
        order_id_expr, "string(id) AS shipments_key"
    )
    batch_sizes = collect_as_dict(
        build_order_batches(assets_df, 10),
        F.struct(ORDER_ID_COLUMN, "batch"),
        "asset_count",
    )
    assert batch_sizes["small", 1] == max(batch_sizes.values()) == 10
    assert sum(batch_sizes.values()) == 20_010 and len(batch_sizes) < 2100


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_bad_records_are_quarantined_with_their_original_fields(
    spark, tmp_path, target, line_end
):
    # Synthetic records with deliberately invalid values.
    records = [
        make_shipment(
            1, "2024-03-10 02:30:00.000001", serial_number='" a""\nb"', model='""'
        ),
        make_shipment(2, quantity="n/a", serial_number="s2"),
        make_shipment(3, None),
        make_shipment(4, returned=None),
        make_shipment("five"),
    ]
    columns = SOURCE_SCHEMAS["shipments"].names
    csv_rows = [
        ["" if row.get(c) is None else str(row[c]) for c in columns] for row in records
    ]
    csv_path = tmp_path / "extract.csv"
    csv_path.write_bytes(
        "".join(",".join(fields) + line_end for fields in [columns, *csv_rows]).encode()
    )

    result = load_shipment_files(spark, str(csv_path), target)
    assert result.loaded.schema == SOURCE_SCHEMAS["shipments"]
    assert to_multiset(
        result.loaded, "fs_serial_number", "fs_model", "fs_etl_load_date"
    ) == to_multiset([(' a"\nb', "", datetime(2024, 3, 10, 2, 30, 0, 1))])
    quarantine_columns = (
        "original.fs_shipments_key",
        "outcome",
        "fs_serial_number",
        "original.fs_quantity",
    )
    assert to_multiset(result.quarantine, *quarantine_columns) == to_multiset(
        [
            ("2", "malformed", None, "n/a"),
            ("3", "no_load_time", None, None),
            ("4", "no_flag", None, None),
            ("five", "malformed", None, None),
        ]
    )
    assert result.outcomes().count() == len(records)
