"""Synthetic corpus builders, reference implementations and assertion helpers."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.expected import load_expected_sql
from tests.support import to_multiset

# Covers null, empty and blank text, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "É é\u00a0è\u2003x \x1c y",
    "😀 𝒜\x00b\x0b\x0cz",
    "a " * 90,
]


def table(spark, schema, rows, partitions=2):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).coalesce(partitions)


def documents(spark, texts, partitions=2):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", enumerate(texts), partitions)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def word_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = [f"new{rng.randrange(10**6)}"] * rng.choice([0, 1, 1, 2])
        words[index : index + 1] = replacement or words[index : index + 1] * (
            len(words) == 1
        )
    return " ".join(words)


def assert_matches_reference_sql(spark, query, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = conn.execute(load_expected_sql(query.__name__))
        columns = [column[0] for column in result.description]
        expected = result.fetchall()
    actual = query(spark, data_dir)
    assert (
        actual.columns == columns
        and to_multiset(actual) == to_multiset(expected)
        and expected
    )
