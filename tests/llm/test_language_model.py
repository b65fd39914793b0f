import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadbay.llm.language_model import train_class_model
from loadbay.llm.queries import class_model_scores
from loadbay.llm.word_classes import _find_best_class, log_likelihood
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    random_text,
    split,
    table,
)

END_TOKEN = " "
PARTS_OF_SPEECH = list(
    map(str.split, ["the a some no", "cat dog fox hen owl", "ran sat ate hid"])
)


def tokens(text):
    return [*split(lower(text)), END_TOKEN]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def units_of(model, words):
    return model.lexicon.units_of(pa.array(words, pa.string())).tolist()


def unigram_score(counts, text):
    total = counts.total() + len(counts) + 1
    return sum(log10((counts[token] + 1) / total) for token in tokens(text))


TRAINING_TEXTS = (
    [generate_sentences(seed, 30) for seed in range(30)]
    + [random_text(1, 200, 150)] * 2
    + EDGE_CASE_TEXTS[:-1]
)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_TEXTS).withColumns(
        {"word": F.lit(1), "n": F.lit(None)}
    )
    return train_class_model(
        docs, n_classes=5, passes=10, clustered_words=13, broadcast_words=40
    )


def test_find_best_class_maximizes_likelihood():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.random((12, 12)) * 4)
    classes = rng.integers(4, size=12)

    def count_class_bigrams(word, target):
        membership = np.eye(4)[np.where(np.arange(12) == word, target, classes)]
        return membership.T @ counts @ membership

    for word, current_class in enumerate(classes):
        outgoing, incoming = (
            np.bincount(classes, row, 4) for row in (counts[word], counts[:, word])
        )
        best_class = _find_best_class(
            count_class_bigrams(word, current_class),
            current_class,
            outgoing,
            incoming,
            counts[word, word],
        )
        likelihoods = [
            log_likelihood(count_class_bigrams(word, target)) for target in range(4)
        ]
        assert likelihoods[best_class] == pytest.approx(max(likelihoods))


def test_clustering_separates_parts_of_speech(model):
    classes = [set(model.classes[units_of(model, words)]) for words in PARTS_OF_SPEECH]
    assert len(set.union(*classes)) == sum(map(len, classes))


def test_probabilities_sum_to_one(model):
    counts = Counter(word for text in TRAINING_TEXTS for word in split(lower(text)))
    expected_sizes = Counter(model.classes[model.lexicon.n_single :])
    expected_sizes[model.classes[model.lexicon.end_unit]] += len(TRAINING_TEXTS)
    for word, unit in zip(counts, units_of(model, list(counts))):
        expected_sizes[model.classes[unit]] += counts[word] + 1
    assert dict(enumerate(model.class_sizes)) == expected_sizes
    assert model.transitions.sum(axis=1) == pytest.approx(1)


def test_scores_match_formula_for_broadcast_joined_and_unknown_words(spark, model):
    def get_class_transitions(text):
        end_unit = model.lexicon.end_unit
        return list(
            pairwise(
                model.classes[[end_unit, *units_of(model, tokens(text)[:-1]), end_unit]]
            )
        )

    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    transition_counts = Counter(
        transition
        for text in TRAINING_TEXTS
        for transition in get_class_transitions(text)
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    n_classes = len(model.class_sizes)
    texts = [
        *EDGE_CASE_TEXTS,
        "The CAT sat",
        "sat cat the",
        random_text(2, 300, 300),
        random_text(3, 100_000, 200),
    ]
    scored = collect_by_id(
        model.score(documents(spark, texts).withColumn("score", F.lit("x")))
    )
    assert model.rare_words.count() > 50 and len(model.lexicon.words) <= 40
    for doc_id, text in enumerate(texts):
        expected = sum(
            log10((transition_counts[a, b] + 1) / (outgoing_counts[a] + n_classes))
            + log10((counts[token] + 1) / model.class_sizes[b])
            for token, (a, b) in zip(
                tokens(text), get_class_transitions(text), strict=True
            )
        )
        row = scored[doc_id]
        assert row.n_tokens == len(tokens(text))
        assert row.n_known == sum(token in counts for token in tokens(text))
        assert row.score == pytest.approx(expected)
        assert row.unigram_score == pytest.approx(unigram_score(counts, text))
        assert row.perplexity == pytest.approx(10 ** (-expected / row.n_tokens))
    assert (
        scored[len(EDGE_CASE_TEXTS)].score > scored[len(EDGE_CASE_TEXTS) + 1].score + 3
    )


def test_handles_duplicate_ids_null_ids_and_empty_inputs(spark):
    empty_model = train_class_model(documents(spark, []), passes=1)
    docs = table(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, "c")]
    )
    (row,) = empty_model.score(docs).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0) and row.score < 0
    assert empty_model.score(documents(spark, [])).collect() == []


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir, sample_documents
):
    held_out = {
        d["doc_id"]: zlib.crc32(b"%d" % d["doc_id"]) % 7 == 2 for d in sample_documents
    }
    training_texts = [d["text"] for d in sample_documents if not held_out[d["doc_id"]]]
    counts = Counter(token for text in training_texts for token in tokens(text))
    scored = collect_by_id(class_model_scores(spark, small_dir))
    for doc in sample_documents:
        row, doc_tokens = scored[doc["doc_id"]], tokens(doc["text"])
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            counts.total(),
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            unigram_score(counts, doc["text"]), rel=1e-9
        )
    assert (
        sum(row.score - row.base_score for row in scored.values() if row.held_out) > 0
    )
