import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.llm import verification
from loadbay.llm.corpus import settle
from loadbay.llm.jaccard_join import (
    build_candidate_cells,
    drop_near_duplicates,
    compute_set_stats,
    find_similar_texts,
    find_similarity_components,
)
from loadbay.llm.queries import near_duplicate_groups
from loadbay.llm.reach import filter_cross_component_candidates
from loadbay.llm.segments import SegmentScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower,
    random_text,
    word_ngrams,
    split,
    table,
)
from tests.support import to_multiset, settings


def shingles(text, width):
    words = split(lower(text))
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def meets_jaccard_threshold(a, b, threshold):
    return bool(a) and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))


def compute_expected_clusters(texts, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if b not in clusters[a] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return to_multiset(
        [
            (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
            for doc_id in shingle_sets
        ]
    )


def generate_near_duplicate_texts():
    """Generate texts of varying length, with duplicates and edit chains above and below the thresholds."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b", "A  b", "a b c"]
    for seed, length in enumerate([4, 6, 9, 14, 22, 30, 41, 60, 90, 135, 200, 300] * 2):
        variants = [random_text(seed, length)]
        for _ in range(9):
            n_edits = rng.randrange(length // 30 + 2)
            variants.append(
                apply_random_edits(rng.choice(variants), rng.random(), n_edits)
            )
        texts += variants
    base_text = random_text(99, 120)
    texts += [apply_random_edits(base_text, seed, seed % 6) for seed in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_probe_hits_exceed_spare_probe_count_for_similar_sets(threshold):
    scheme = SegmentScheme(1, threshold)
    rng = random.Random(1)
    n_passed = 0
    for trial in range(700):
        n_shared = rng.choice([1, 3, 8, 17, 34, 85, 340])
        n_unshared = int(n_shared * (1 / Fraction(str(threshold)) - 1))
        n_right_only = rng.randint(0, n_unshared // 2)
        words = [f"{trial}-{n}" for n in range(n_shared + n_unshared)]
        texts = pa.array(
            [" ".join(words[n_right_only:]), " ".join(words[: n_right_only + n_shared])]
        )
        assert meets_jaccard_threshold(
            *(shingles(text, 1) for text in texts.to_pylist()), threshold
        )

        rows = pa.table(
            scheme.signatures(pa.record_batch({"doc_id": [0, 1], "text": texts}))
        )
        rows = [tuple(row.values()) for row in rows.to_pylist()]
        index = {
            (sig, is_deletion)
            for doc, sig, band_offset, _, is_deletion in rows
            if doc == 1 and band_offset == 0
        }
        hits = defaultdict(set)
        for doc, sig, band_offset, segment, is_deletion in rows:
            if doc == 0 and not is_deletion and (sig, False) in index:
                hits[band_offset] |= {(segment, 1), (segment, 2)}
            elif doc == 0 and (sig, not is_deletion) in index:
                hits[band_offset].add((segment, 2))
        spare_probes = scheme.measure(texts)["spare_probes"][0].as_py()
        _, _, upper_bounds = scheme._bands(scheme.measure(texts[:1])["n_shingles"])
        _, n_deletion_segments = scheme._segment_counts(upper_bounds)
        usable_hits = {
            band_offset: sum(
                probe == 1 or segment < n_deletion_segments[band_offset]
                for segment, probe in band_hits
            )
            for band_offset, band_hits in hits.items()
        }
        n_passed += any(
            count > spare_probes[band_offset]
            for band_offset, count in usable_hits.items()
        )
    assert n_passed == 700


@pytest.mark.parametrize(
    "width, threshold, tile_shingles",
    [(4, 0.85, 2000), (5, 0.8, 250_000), (2, 0.5, 900)],
)
def test_components_match_brute_force(spark, width, threshold, tile_shingles):
    texts = generate_near_duplicate_texts()
    actual = find_similarity_components(
        documents(spark, texts), width, threshold, tile_shingles
    )
    assert to_multiset(actual) == compute_expected_clusters(
        dict(enumerate(texts)), width, threshold
    )


def test_large_near_duplicate_cluster_does_not_materialize_all_pairs(
    spark, monkeypatch
):
    def settle_spy(df):
        df = settle(df)
        row_counts.append(df.count())
        return df

    row_counts, base_text = [], random_text(0, 150)
    texts = [
        apply_random_edits(base_text, n, 1) if n % 3 == 0 else random_text(n, 30)
        for n in range(6000)
    ]
    monkeypatch.setattr(verification, "settle", settle_spy)
    monkeypatch.setattr(verification, "_LINKS_PER_TASK", 1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = find_similarity_components(
            documents(spark, texts), tile_shingles=20_000
        )
    assert to_multiset(actual, "doc_id", "component_id") == to_multiset(
        (n, n if n % 3 else 0) for n in range(6000)
    )
    assert max(row_counts) < 30 * 2000


def test_templated_pages_below_threshold_skip_pairwise_comparison(spark, monkeypatch):
    def links_spy(self, tiled_docs, tile_pairs, only_new):
        row_counts.append(tiled_docs.select(F.explode(tile_pairs)).count())
        return find_links(self, tiled_docs, tile_pairs, only_new)

    def make_page(n):
        return " ".join(
            f"{n}-{i}" if i % 30 == 15 else word for i, word in enumerate(template)
        )

    row_counts = []
    find_links = verification.Candidates._links
    template = random_text(0, 120).split()
    texts = [
        *map(make_page, range(1500)),
        *(f"{make_page(n)} again" for n in range(20)),
    ]
    monkeypatch.setattr(verification.Candidates, "_links", links_spy)
    actual = find_similarity_components(documents(spark, texts), tile_shingles=2000)
    assert to_multiset(actual, "doc_id", "component_id") == to_multiset(
        (n, n % 1500) for n in range(1520)
    )
    assert row_counts[0] >= 1500 and sum(row_counts[1:]) < 1500


@pytest.mark.parametrize("width, threshold", [(1, 0.85), (3, 0.8)])
def test_candidate_filter_keeps_both_documents_of_every_similar_pair(
    spark, width, threshold
):
    words = random_text(1000, 20, 10**9).split()
    texts = [
        *dict.fromkeys(generate_near_duplicate_texts()),
        " ".join(words),
        " ".join(words[:17]),
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    rows = [(0, n, len(shingle_set), n) for n, shingle_set in enumerate(shingle_sets)]
    members = table(
        spark, "cell long, doc_id long, n_shingles long, component long", rows
    )
    candidates = filter_cross_component_candidates(
        members, documents(spark, texts), SegmentScheme(width, threshold)
    )
    pairs = combinations(range(len(shingle_sets)), 2)
    matched_ids = {
        n
        for a, b in pairs
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
        for n in (a, b)
    }
    assert (
        matched_ids
        <= {row.doc_id for row in candidates.collect()}
        < set(range(len(shingle_sets)))
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets = {texts.index(text): shingles(text, 3) for text in texts}
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 0.8)
    ]
    similar_pairs, canonical_ids = find_similar_texts(
        documents(spark, texts), 3, 0.8, tile_shingles=5000
    )
    assert to_multiset(similar_pairs) == to_multiset(expected) and len(expected) > 1000
    assert all(
        row.original == texts.index(texts[row.doc_id])
        for row in canonical_ids.collect()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_text(1, 40, 10**9).split()
    long_text = random_text(2, 200_000, 10**9)
    texts = [
        " ".join(words[:20]),
        " ".join(words[:17]),
        " ".join(words[20:]),
        " ".join(words[24:]),
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 50),
        f"{long_text} {random_text(3, 50_000, 10**9)}",
    ]
    actual = find_similarity_components(documents(spark, texts), 1, 0.85)
    assert to_multiset(actual) == compute_expected_clusters(
        dict(enumerate(texts)), 1, 0.85
    )
    assert to_multiset(actual, "component_id") == to_multiset(
        zip([0, 0, 2, 3, 4, 4, 6])
    )


def test_shared_boilerplate_produces_few_candidates(spark):
    docs = documents(
        spark,
        [f"{random_text(0, 60)} {random_text(seed, 140)}" for seed in range(1, 301)],
    )
    scheme = SegmentScheme(4, 0.85)
    members = build_candidate_cells(docs, compute_set_stats(docs, scheme), scheme)
    assert members.filter("probes != 0").count() <= 3


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 200)
    rows = [
        (7, text, "a", 1),
        (3, f"{text} more", "b", None),
        (3, f"{text} more", "b", None),
    ]
    rows += [(5, None, "c", 3), (6, None, "d", 4), (None, text, "e", 5)]
    docs = table(spark, "doc_id long, text string, component_id string, cell int", rows)
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        [rows[1], rows[3], rows[4]]
    )


def test_handles_empty_input(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir, sample_documents):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    assert to_multiset(
        near_duplicate_groups(spark, small_dir)
    ) == compute_expected_clusters(texts, 4, 0.85)
