import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.decontamination import WuManber, drop_contaminated, find_contamination
from loadbay.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    collect_by_id,
    documents,
    lower,
    random_text,
    word_ngrams,
    table,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_expected_contamination(text, items, width):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        length = min(width, len(tokenize(item_text)))
        item_ngrams = set(word_ngrams(tokenize(item_text), length)) if length else ()
        for start, ngram in enumerate(word_ngrams(words, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("length", [1, 2, 3, 4, 9])
def test_wu_manber_finds_all_matches_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    words, patterns = rng.integers(3, size=9000), rng.integers(2, size=(60, length))
    patterns = np.unique(patterns, axis=0)
    pattern_ids = {
        tuple(pattern): pattern_id
        for pattern_id, pattern in enumerate(patterns.tolist())
    }
    windows = enumerate(word_ngrams(words.tolist(), length))
    expected = [
        (start, pattern_ids[ngram]) for start, ngram in windows if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(words))) == expected != []


def test_shift_table_skips_nearly_all_positions():
    rng = np.random.default_rng(1)
    matcher = WuManber(rng.integers(1000, size=(500, 10)))
    assert len(matcher._unskippable(rng.integers(1000, size=100_000))) < 1000


@pytest.mark.parametrize("index_chars", [100_000, 300])
def test_contamination_matches_brute_force_with_single_or_multiple_indexes(
    spark, index_chars
):
    items = [(item_id, random_text(item_id, 30)) for item_id in (2, 10, 11)]
    items += [
        (2, random_text(5, 12)),
        (None, random_text(6, 10)),
        (7, random_text(10, 14)),
        (7, random_text(10, 14)),
    ]
    items += [(20, "What's É?"), (21, "one"), (22, None), (23, "?!")]
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "WHAT S É", "what s é"]
    for _ in range(150):
        passages = [rng.choice(items[:7])[1].split() for _ in range(2)]
        excerpts = [
            words[rng.randrange(8) :][: rng.randrange(7, 16)] for words in passages
        ]
        texts.append(
            rng.choice([" ", "_", ",\n"])
            .join([*excerpts[0], "x", *excerpts[1]])
            .upper()
        )
    ngram_words = random_text(2, 10).split()
    texts += [
        " ".join(ngram_words[:5]),
        " ".join(ngram_words[5:]),
        f"{random_text(9, 100_000)} {random_text(11, 10)}",
    ]
    benchmark = table(spark, ITEM_SCHEMA, items)
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark, index_chars=index_chars)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][2:] == compute_expected_contamination(text, items, 10)


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    rows = [(1, "a secret b"), (None, "clean"), (3, None), (3, None)]
    docs = table(spark, "doc_id long, text string", rows)
    docs = docs.withColumns({"findings": F.lit(1), "n_words": F.lit(2)})
    benchmark = table(spark, ITEM_SCHEMA, [(1, "Secret")])
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        [(*row, 1, 2) for row in rows[1:]]
    )
    assert drop_contaminated(docs, table(spark, ITEM_SCHEMA, [])).count() == 4
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(spark, benchmark_overlap, medium_dir)
