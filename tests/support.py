"""Test helpers for building source tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.expected import load_expected_sql
from loadbay.sources.schemas import SOURCE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
_ROWS_PER_FILE = 400


def make_shipment(key, loaded="2024-06-25 12:00", **columns):
    """Build an eligible shipment row. Pass column names without the fs_ prefix."""
    loaded = loaded and datetime.fromisoformat(loaded)
    row = {
        "shipments_key": key,
        "equipment": 1,
        "returned": 0,
        "etl_load_date": loaded,
        **columns,
    }
    return {f"fs_{name}": value for name, value in row.items()}


def site(key, number, **columns):
    """Build a current customer site row. Pass column names without the dcb_ prefix."""
    row = {"site_key": key, "customer_number": number, "current_row": 1, **columns}
    return {f"dcb_{name}": value for name, value in row.items()}


def job(key, street, **columns):
    """Build a current job row. Pass column names without the dj_ prefix.

    Address fields other than the street default to ''.
    """
    address_fields = (
        "address_line2 city county state_province_code country_code postal_code".split()
    )
    row = {"job_key": key, "job_address_line1": street, "current_row": 1}
    row |= {f"job_{field}": "" for field in address_fields} | columns
    return {f"dj_{name}": value for name, value in row.items()}


def line(key, order, number="1", **columns):
    """Build an order line row. Pass column names without the doi_ prefix."""
    row = {
        "order_info_key": key,
        "sales_order_number": order,
        "sales_order_line_number": number,
    }
    return {f"doi_{name}": value for name, value in (row | columns).items()}


def make_lookup_row(kind, key, value, **columns):
    row = {"kind": kind, "key": key, "value": value, **columns}
    return {f"lk_{name}": value for name, value in row.items()}


def write_rows(path, table, rows):
    schema = SOURCE_SCHEMAS[table]
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), f"unknown column of {table}"
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder, tables):
    """Write all twelve source tables, splitting larger ones across files, and return the folder."""
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for table in SOURCE_SCHEMAS:
        rows = tables.get(table, [])
        for start in range(0, len(rows) or 1, _ROWS_PER_FILE):
            chunk = rows[start : start + _ROWS_PER_FILE]
            write_rows(f"{folder}/{table}.parquet/{start}.parquet", table, chunk)
    return str(folder)


def run_sql(folder, sql):
    """Run a query in DuckDB and return its schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as conn:
        for table in SOURCE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = conn.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
        dtypes = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in columns
        ]
        return dtypes, result.fetchall()


def build_deliverable_sql(name):
    """Return a deliverable's reference SQL without ids, which may be assigned in any order."""
    sql_name_overrides = {
        "stage_accounts": "unnumbered_accounts",
        "stage_addresses": "unnumbered_addresses",
    }
    return load_expected_sql(sql_name_overrides.get(name, name))


def override_shipments_sql(sql, shipments_sql):
    """Wrap ``sql`` so that ``shipments`` resolves to a query over ``stored_shipments``."""
    return f"""
        WITH stored_shipments AS (SELECT * FROM shipments)
        SELECT * FROM (WITH shipments AS ({shipments_sql}) SELECT * FROM ({sql}))
    """


def as_it_ran_on(sql, run_date):
    """Adapt a query written for the 2024-06-30 run to evaluate as of ``run_date``."""
    date_offset = f"to_days((DATE '2024-06-30' - DATE '{run_date}')::INTEGER)"
    return override_shipments_sql(
        sql,
        f"""
        SELECT * REPLACE (fs_etl_load_date + {date_offset} AS fs_etl_load_date)
        FROM stored_shipments
        WHERE stored_shipments.fs_etl_load_date < DATE '{run_date}' + 1
        """,
    )


def to_multiset(rows, *columns):
    """Convert rows, or selected DataFrame columns, to a Counter for order-independent comparison."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect_as_dict(df, key, value):
    """Collect two DataFrame columns into a dict, asserting that the key column is unique."""
    pairs = [tuple(row) for row in df.select(key, value).collect()]
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def assert_matches_sql(df, folder, sql):
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes
    assert to_multiset(df) == to_multiset(expected_rows)


def get_file_mtimes(folder):
    """Map each file path to its modification time, for checking that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
