from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm.corpus import settle
from loadbay.llm.queries import read_table
from tests.llm.support import collect_by_id, apply_random_edits, random_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string"
FOOTER = "All rights reserved"
MAILBOX = "someone@example.org"
# Synthetic corpus that exercises every pipeline stage.
TEXTS = {
    **{n: f"{random_text(n, 60 + n)} {'x' * n}\n{FOOTER}" for n in range(1, 16)},
    20: None,
    21: "",
    22: "again and " * 50,
    30: random_text(30, 300),
    31: random_text(30, 300),
    32: apply_random_edits(random_text(30, 300), 1, 2),
    40: f"{random_text(40, 70)} {random_text(99, 12)}",
    50: f"{random_text(50, 80)} write to {MAILBOX}",
    60: random_text(60, 100_000),
}


def write_corpus(spark, corpus_dir, rows):
    table(spark, SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = table(spark, "item_id long, text string", [(1, random_text(99, 30))])
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rows = [
        (n, text, None, "site" if n < 20 else None, None, "own")
        for n, text in TEXTS.items()
    ]
    rows += [rows[0], (None, random_text(70, 90), "en", "site", 1, "own")]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    results = {}
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = settle(stage(spark, docs, corpus_dir))
    return results


def test_each_filter_drops_only_expected_documents(stages):
    remaining_ids = set(TEXTS)
    dropped_ids = {
        "quality_rules": {20, 21, 22},
        "near_duplicates": {31, 32},
        "decontamination": {40},
    }
    for name in list(stages)[:-1]:
        remaining_ids -= dropped_ids.get(name, set())
        assert collect_by_id(stages[name]).keys() == remaining_ids
        assert (
            stages[name].dtypes
            == stages[name].sparkSession.createDataFrame([], SCHEMA).dtypes
        )


def test_cleaning_removes_only_boilerplate_and_pii(stages):
    for doc_id, row in collect_by_id(stages["pii"]).items():
        expected = TEXTS[doc_id].replace(f"\n{FOOTER}", "").replace(MAILBOX, "[EMAIL]")
        assert (row.text, row.n_chars, row.position) == (expected, len(expected), "own")


def test_mixing_assigns_contiguous_offsets_to_cleaned_texts(stages):
    cleaned = collect_by_id(stages["pii"])
    position = 0
    for row in stages["mixing"].orderBy("position").collect():
        assert (row.text, row.position) == (cleaned[row.doc_id].text, position)
        position += len(row.text.split())
    assert position > 0


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("near_duplicates", [1, 2, 3, 5]),
        ("decontamination", [1, 2, 3, 3, 4, None, 5]),
        ("pii", [1, 2, 3, 3, 4, None, 5]),
        ("mixing", [3, 4, 5]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, ids
):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "tie"),
        (3, "tie"),
        (4, "tie"),
        (None, "x"),
        (5, TEXTS[60]),
    ]
    corpus_dir = write_corpus(spark, tmp_path, input_rows)
    colliding_columns = dict.fromkeys(
        ["findings", "pii", "size", "component_id", "a.b"], F.lit("own")
    )
    docs = read_table(spark, corpus_dir, "documents").withColumns(colliding_columns)
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir).collect()
    first_epoch_rows = [row for row in rows if not row.asDict().get("epoch")]
    assert Counter(row.doc_id for row in first_epoch_rows) == Counter(ids)
    assert all(
        row[:2] in input_rows
        and {row[column] for column in colliding_columns} == {"own"}
        for row in rows
    )


def test_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(spark, tmp_path, []), f"{tmp_path}/mix"])
    assert spark.read.parquet(f"{tmp_path}/mix").collect() == []
