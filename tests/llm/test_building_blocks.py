import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import parcels, repeats
from loadbay.llm.corpus import deduplicate_by_id
from loadbay.llm.expressions import prefix_scan
from loadbay.llm.words import (
    LOWER_CASE,
    Words,
    pair_hashes,
    pair_ids,
    rolling_reduce,
    iter_text_blocks,
)
from tests.llm.support import documents, lower, word_ngrams, split, table
from tests.physical_plans import get_executed_plan
from tests.support import to_multiset

TEXTS = st.lists(
    st.none() | st.text("aAé😀 \t\n\x0b\x1c\u00a0", max_size=30), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_tokenization_matches_reference_regex(texts, arrow_type):
    words = Words(pa.array(["cut off", *texts], arrow_type)[1:], LOWER_CASE)
    expected = [split(lower(text)) for text in texts]
    assert words.all.to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_rolling_hashes_and_ids_map_one_to_one_to_ngrams(texts, width):
    words = Words(pa.array(texts, pa.string()))
    expected = [ngram for text in texts for ngram in word_ngrams(split(text), width)]
    _, starts = words.windows(width)
    for values, combine in (
        (words.hashes()[0], pair_hashes),
        (words.encode()[1], pair_ids),
    ):
        actual = rolling_reduce(values, width, combine)[starts].tolist()
        assert (
            len(set(actual))
            == len(set(expected))
            == len(set(zip(actual, expected, strict=True)))
        )


def test_text_blocks_preserve_all_rows_without_splitting_texts():
    texts = ["x" * size for size in (0, 3, 50, 1, 0, 9, 9, 9)] + [None]
    blocks = list(iter_text_blocks([pa.record_batch({"text": texts})], block_bytes=10))
    assert (
        len(blocks) > 3
        and [t for block in blocks for t in block["text"].to_pylist()] == texts
    )


def test_prefix_scan_handles_any_array_length(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(99) for _ in range(size)]
        for size in (0, 1, 16, 17, 20, 21, 3000)
    ]
    df = table(spark, "items array<int>", zip(arrays)).select(
        "items",
        prefix_scan(F.col("items"), lambda a, b: a + b),
        prefix_scan(F.col("items"), lambda a, b: F.greatest(a, b)),
    )
    for items, running_sum, running_max in df.collect():
        assert running_sum == list(accumulate(items, initial=0))
        assert running_max == list(accumulate(items, max, initial=0))


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (2, "c", None),
        (2, "c", None),
    ]
    docs = table(
        spark, "doc_id int, text string, row string", [*rows, (None, "d", "x")]
    )
    assert to_multiset(deduplicate_by_id(docs)) == to_multiset(
        [(1, "b", "y"), (2, "c", None)]
    )


def test_hot_key_is_distributed_evenly_across_shards():
    keys = pair_hashes(np.arange(9000, dtype=np.uint64), np.uint64(1))
    keys[::3] = keys[0]
    batch = pa.record_batch({"doc_id": np.arange(9000), "key": keys})
    packed = repeats._pack_weighted_entries(
        batch, ["key"], parcels.ShardRouter(9000, partitions=30)
    )
    sizes = packed["doc_id"].value_lengths().to_numpy()
    assert sizes.sum() == 9000 and sizes.max() < 1.3 * sizes.mean()


def test_shard_buffer_stays_bounded_when_key_repeats_in_every_batch(monkeypatch):
    def spy_counts(keys, weights):
        input_sizes.append(len(weights))
        return repeats.exact_counts(keys, weights)

    monkeypatch.setattr(parcels, "_LOAD", 50)
    input_sizes = []
    keys = np.array([1, 2, *[7] * 5000, 3, 1])
    weights = np.ones(len(keys), np.int8)
    entries = pa.record_batch(
        {"doc_id": np.arange(len(keys)), "key": keys, "weight": weights}
    )
    batches = (entries[start : start + 10] for start in range(0, len(keys), 10))
    duplicates = pa.concat_batches(
        list(repeats._find_shard_duplicates(batches, ["key"], spy_counts))
    )
    assert sorted(duplicates["doc_id"].to_pylist()) == [0, *range(2, 5002), 5003]
    assert max(input_sizes) <= 103


@pytest.mark.parametrize("expected", [10**6, 8 * 10**9, 10**10, 2 * 10**13, 10**15])
def test_packed_rows_keep_minimum_average_size_at_any_corpus_size(expected):
    router = parcels.ShardRouter(expected, partitions=200)
    doc_ids = np.arange(parcels._LOAD)
    shard_ids = router.shard_of(pair_hashes(doc_ids.view(np.uint64), np.uint64(1)))
    packed = router.parcels(pa.record_batch({"doc_id": doc_ids}), shard_ids, lane=12345)
    sizes = packed["doc_id"].value_lengths().to_numpy()
    assert sizes.sum() == len(doc_ids) and sizes.mean() >= 32


@pytest.mark.parametrize("fan_out, hops", [(24, 1), (5, 2), (3, 3)])
def test_finds_duplicates_within_and_across_batches_and_tasks(
    spark, monkeypatch, fan_out, hops
):
    def explode_words(block):
        words = Words(block["text"])
        doc_indices, _ = words.windows(1)
        hashes = words.hashes()[0].view(np.int64)
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "key": hashes,
            "word": words.all,
        }

    monkeypatch.setattr(parcels, "_LOAD", 50)
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    rng = random.Random(2)
    texts = [
        " ".join(str(rng.randrange(900)) for _ in range(20)) + " hot" for _ in range(40)
    ]
    duplicates = repeats.find_duplicate_entries(
        documents(spark, texts, partitions=3),
        explode_words,
        columns={"key": "long", "word": "string"},
        keys=["key"],
        returned=["word"],
        expected=840,
    )
    counts = Counter(word for text in texts for word in text.split())
    expected = [
        (n, w) for n, text in enumerate(texts) for w in text.split() if counts[w] > 1
    ]
    assert to_multiset(duplicates.select("doc_id", F.explode("word"))) == to_multiset(
        expected
    )
    assert get_executed_plan(duplicates).count("FlatMapGroupsInArrow") == 2 * hops
