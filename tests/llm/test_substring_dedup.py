import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.queries import repeated_passage_removal
from loadbay.llm.repeats import exact_counts
from loadbay.llm.substring_dedup import (
    count_min_estimates,
    remove_repeated_passages,
    find_candidate_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    documents,
    apply_random_edits,
    random_text,
    word_ngrams,
    split,
    table,
)
from tests.support import to_multiset


def compute_expected_dedup(texts, width):
    counts = Counter(
        ngram for text in texts for ngram in word_ngrams(split(text), width)
    )
    for doc_id, words in enumerate(map(split, texts)):
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, width))
            if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = [rng.integers(300_000, size=100_000).astype(np.uint64)]
    weights = rng.integers(1, 3, size=100_000)
    estimates = count_min_estimates(keys, weights)
    counts = exact_counts(keys, weights)
    assert (estimates >= counts).all() and 0 < (estimates > counts).mean() < 0.003


@pytest.mark.parametrize("width", [1, 6, 35])
def test_dedup_matches_brute_force(spark, width):
    rng = random.Random(width)
    passage = random_text(0, 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 80),
        random_text(1, 80).replace(" ", "\n\t"),
        random_text(1, 80).upper(),
    ]
    texts += [
        random_text(2, 34),
        random_text(2, 34),
        f"{random_text(3, 35)} x {random_text(3, 35)}",
        "a b " * 18 + "a",
    ]
    for seed in range(10, 90):
        excerpt = passage[rng.randrange(80) :][: rng.randrange(25, 60)]
        texts.append(
            f"{random_text(seed, rng.randrange(40))} {apply_random_edits(' '.join(excerpt), seed, seed % 2)}"
        )
    texts.append(f"{random_text(5, 150_000, 10**6)} {random_text(1, 40)}")
    deduped_df = remove_repeated_passages(documents(spark, texts, partitions=4), width)
    assert to_multiset(deduped_df) == to_multiset(compute_expected_dedup(texts, width))


def test_unique_text_yields_few_candidate_windows(spark):
    docs_df = documents(spark, [random_text(seed, 500) for seed in range(200)])
    candidates = find_candidate_windows(docs_df, 35).collect()
    assert sum(sum(row.length) for row in candidates) < 0.01 * 200 * 500


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "x y x y")]
    docs_df = table(spark, "doc_id long, text string", rows).withColumn(
        "start", F.lit("own")
    )
    assert to_multiset(remove_repeated_passages(docs_df, 2)) == to_multiset(
        [(1, "a b c", 3, 0), (2, "", 4, 4)]
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(spark, repeated_passage_removal, medium_dir)
