import csv
import gzip
import random
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.sources.catalog import Sources, SourceSchemaError
from loadbay.sources.delimited import read_csv, read_csv_leniently, write_csv
from loadbay.sources.files import ConcurrentWriteError
from loadbay.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from loadbay.sources.stored import StoredFiles, StoredTable
from tests.physical_plans import get_executed_plan
from tests.support import to_multiset, collect_as_dict, get_file_mtimes


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value bigint"
    ).coalesce(1)


def stop(_):
    raise InterruptedError


def test_schema_check_reports_all_missing_and_mistyped_columns(spark, small_dir):
    sources = Sources.from_folder(spark, small_dir)
    sources.check()
    invalid_df = (
        sources["shipments"].drop("fs_model").withColumn("fs_quantity", F.lit("1"))
    )
    with pytest.raises(
        SourceSchemaError, match="fs_model is missing.*fs_quantity is string"
    ):
        sources.with_tables(shipments=invalid_df).check()


def test_sources_load_from_catalog(spark, small_dir):
    products_df = Sources.from_folder(spark, small_dir)["equipment"]
    products_df.withColumn("extra", F.lit(1)).createOrReplaceGlobalTempView("equipment")
    sources = Sources.from_database(spark, "global_temp")
    sources.check(["equipment"])
    assert to_multiset(sources["equipment"]) == to_multiset(products_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_paths = get_input_paths(materialize(spark.range(3)))
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in inner_paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_write_preserves_previous_version(spark, pairs, target):
    table = StoredTable(spark, target)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(("a", 1)), by="first")
    with pytest.raises(InterruptedError):
        table.replace(pairs(("b", 2)), audit=stop)
    assert to_multiset(StoredTable(spark, target).read()) == to_multiset([("a", 1)])
    assert table.notes() == {"by": "first"}

    table.replace(pairs(("c", 3)))
    assert (to_multiset(table.read()), to_multiset(table.read(version=1))) == (
        to_multiset([("c", 3)]),
        to_multiset([("a", 1)]),
    )
    assert (
        len(table.unused_folders()),
        len(table.unused_folders(keep_versions=2)),
    ) == (2, 1)


def test_slower_concurrent_writer_fails(spark, pairs, target):
    def commit_concurrent_write(_):
        StoredTable(spark, target).replace(pairs(("fast", 1)))

    with pytest.raises(ConcurrentWriteError):
        StoredTable(spark, target).replace(
            pairs(("slow", 1)), audit=commit_concurrent_write
        )
    assert to_multiset(StoredTable(spark, target).read()) == to_multiset([("fast", 1)])


def test_upsert_replaces_all_rows_for_key_without_rewriting_files(spark, pairs, target):
    table = StoredTable(spark, target, keys=["key"])
    table.upsert(pairs(("a", 1), ("a", 2), (None, 3), ("", 4)))
    mtimes_before = get_file_mtimes(target)
    table.upsert(pairs(("a", 5), (None, 6), (None, 7)))
    table.upsert(pairs())
    table.append(pairs(("a", 8)).select("value", "key"))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 5), ("a", 8), (None, 6), (None, 7), ("", 4)]
    )
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1))


def get_input_folders(table):
    return {Path(path).parent for path in table.read().inputFiles()}


def test_compaction_merges_only_latest_small_folders_of_same_write_mode(
    spark, pairs, target
):
    table = StoredTable(spark, target, keys=["key"])
    table.replace(pairs(("all", 1), ("old", 1), (None, 1)))
    base_folders = get_input_folders(table)
    for batch_id in range(3):
        updates_df = pairs(("all", 1), (f"k{batch_id}", 1), (None, 1))
        table.merge(
            updates_df, lambda df: df.groupBy("key").sum().toDF(*df.columns), n=batch_id
        )
    expected = {"all": 4, None: 4, "old": 1, "k0": 1, "k1": 1, "k2": 1}
    assert len(get_input_folders(table)) == 4 and table.compact(small_bytes=10) == 0
    assert (
        table.compact() == 3
        and collect_as_dict(table.read(), "key", "value") == expected
    )
    assert len(
        get_input_folders(table) - base_folders
    ) == 1 and base_folders < get_input_folders(table)
    assert table.notes() == {"n": 2}

    table.append(pairs(("old", 2)))
    table.append(pairs(("old", 3)))
    assert table.compact() == 2
    assert to_multiset(table.read()) == to_multiset(
        [*expected.items(), ("old", 2), ("old", 3)]
    )


def test_key_lookup_pushes_down_key_range_filter(spark, pairs, target):
    table = StoredTable(spark, target, keys=["key"])
    table.replace(pairs(("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)))
    matched_df = table.matching(pairs(("b", 0), ("d", 0)))
    assert (
        to_multiset(matched_df) == to_multiset([("b", 2), ("d", 4)])
        and table.matching(pairs()).isEmpty()
    )
    assert "GreaterThanOrEqual(key,b), LessThanOrEqual(key,d)" in get_executed_plan(
        matched_df
    )
    assert to_multiset(table.matching(pairs((None, 0)))) == to_multiset([(None, 5)])


@pytest.mark.parametrize("folder_per_day", [True, False])
def test_read_prunes_to_requested_days(spark, target, folder_per_day):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "day date, key int")

    monday = date(2024, 6, 3)
    tuesday = date(2024, 6, 4)
    table = StoredTable(spark, target, ["key"], "day", folder_per_day)
    table.append(make_df())
    assert table.read().dtypes == make_df().dtypes and table.read().isEmpty()
    table.append(make_df((monday, 1), (None, 2)))
    table.append(make_df((tuesday, 3)))
    assert to_multiset(table.read(days=[None])) == to_multiset([(None, 2)])
    assert to_multiset(table.read(days=[monday])) == to_multiset([(monday, 1)])
    assert len(table.read(days=[tuesday]).inputFiles()) == 1
    assert table.read(days=[]).isEmpty()
    assert to_multiset(
        table.unseen(make_df((None, 2), (monday, 1), (monday, 4)))
    ) == to_multiset([(monday, 4)])
    table.compact()
    assert to_multiset(table.appended_after(2)) == to_multiset([(tuesday, 3)])
    assert table.appended_after(3).isEmpty()


def test_stored_files_are_replaced_atomically(spark, target):
    files = StoredFiles(spark, target)
    initial_path = files.replace(spark.range(2).write.json)
    with pytest.raises(InterruptedError):
        files.replace(stop)
    assert files.current() == initial_path
    files.replace(spark.range(1).write.json)
    assert spark.read.json(files.current()).count() == 1


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, target):
    # Synthetic text that deliberately exercises CSV quoting and encoding edge cases.
    tokens = [*'"\\,\n\r \t0#\0\ufeffé\x85', "\r\n"]
    rng = random.Random(1)

    def random_text():
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randint(0, 5)))])

    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    data = [
        (random_text(), n, random_text(), random_text(), timestamp) for n in range(4000)
    ]
    data += [("x" * 100_000, -1, "", None, None), (None,) * 5]
    df = spark.createDataFrame(
        data, "a string, n int, b string, c string, at timestamp_ntz"
    )
    write_csv(df, target, rows_per_file=300)
    assert to_multiset(read_csv(spark, target, df.schema)) == to_multiset(data)

    records = []
    for path in Path(target).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [(row["a"], row["b"], row["c"]) for row in csv.DictReader(file)]
    assert to_multiset(records) == to_multiset(
        (a or "", b or "", c or "") for a, _, b, c, _ in data
    )


@pytest.mark.parametrize("other_end", ["\r\n", "\n"])
def test_csv_readers_accept_lf_and_crlf_and_preserve_quoted_newlines(
    spark, tmp_path, other_end
):
    def format_field(text):
        return (
            text or ""
            if text in (None, "plain")
            else '"' + text.replace('"', '""') + '"'
        )

    values = [None, "", "plain", "a\r\nb", "a\nb", "\r", "ends\r\n", '"\r\n"']
    data = list(product(values, values)) * 300
    lines = ["a,b", *(",".join(map(format_field, row)) for row in data), ""]
    (tmp_path / "part [1].csv").write_bytes(other_end.join(lines).encode())
    (tmp_path / "part 2.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    schema = StructType.fromDDL("a string, b string")
    assert to_multiset(read_csv(spark, str(tmp_path), schema)) == to_multiset(data * 2)
    assert to_multiset(
        read_csv_leniently(spark, str(tmp_path), schema), "a", "b"
    ) == to_multiset(data * 2)


@pytest.mark.parametrize("read", [read_csv, read_csv_leniently])
def test_csv_readers_reject_header_schema_mismatch(spark, tmp_path, read):
    (tmp_path / "part.csv").write_text("b,a\nx,y\n")
    assert (
        read(spark, str(tmp_path), StructType.fromDDL("b string, a string"))
        .select("a")
        .first()
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read(spark, str(tmp_path), StructType.fromDDL("a string, b string")).collect()


def test_lenient_reader_keeps_malformed_records_with_raw_text(spark, tmp_path):
    # Synthetic test data with deliberately malformed records.
    (tmp_path / "part.csv").write_text('n,s\n1,""\nn/a,x\n3\n4,a,b\n,\n99999999999,y\n')
    parsed_df = read_csv_leniently(
        spark, str(tmp_path), StructType.fromDDL("n int, s string")
    )
    assert to_multiset(parsed_df) == to_multiset(
        [
            (1, "", False, ("1", "", None)),
            (None, "x", True, ("n/a", "x", None)),
            (3, None, True, ("3", None, "3")),
            (4, "a", True, ("4", "a", "4,a,b")),
            (None, None, False, (None, None, None)),
            (None, "y", True, ("99999999999", "y", None)),
        ]
    )
