import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.language_id import decode_viterbi_spans, train_language_profiles
from loadbay.llm.queries import predicted_languages, read_table
from tests.llm.support import collect_by_id, documents, table
from tests.support import to_multiset

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "north": "th ing er st the and".split(),
    "south": "ción ña do que la er".split(),
    "east": "на ко ст ов пр".split(),
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_text(language, 900 - 200 * n, 1), language)
        for n, language in enumerate(SYLLABLES)
    ] * 2
    rows += [(None, "north"), ("123", "digits"), ("αβγ", None)]
    return train_language_profiles(
        table(spark, "text string, lang string", rows).withColumn("n", F.lit(1))
    )


def identify_texts(spark, profiles, texts):
    predictions = collect_by_id(profiles.identify(documents(spark, texts)))
    return [predictions[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_finds_optimal_path(penalty):
    def score_path(scores, path):
        switches = sum(a != b for a, b in pairwise(path))
        return scores[range(len(path)), path].sum() - penalty * switches

    lengths = np.array([5, 0, 1, 7, 3, 7, 0])
    scores = -3 * np.random.default_rng(1).random((lengths.sum(), 3))
    text_ids, _, span_lengths, languages = decode_viterbi_spans(
        scores, lengths, penalty
    )
    for text_id, text_scores in enumerate(np.split(scores, np.cumsum(lengths)[:-1])):
        path = np.repeat(languages, span_lengths)[
            np.repeat(text_ids, span_lengths) == text_id
        ].tolist()
        best_score = max(
            score_path(text_scores, list(candidate))
            for candidate in product(range(3), repeat=len(text_scores))
        )
        assert len(path) == len(text_scores) and score_path(
            text_scores, path
        ) == pytest.approx(best_score)


def test_splits_mixed_text_into_spans_ignoring_isolated_same_script_word(
    spark, profiles
):
    mixed = f"{generate_language_text('north', 20)} 42 {generate_language_text('south', 50).upper()} {generate_language_text('east', 10)}"
    same_script = f"{generate_language_text('north', 20)} {generate_language_text('south', 1)} {generate_language_text('north', 20)}"
    other_script = (
        f"{generate_language_text('north', 5)} ж {generate_language_text('north', 5)}"
    )
    rows = identify_texts(spark, profiles, [mixed, same_script, other_script])
    assert [list(map(tuple, row.lang_spans)) for row in rows] == [
        [("north", 0, 20), ("south", 21, 71), ("east", 71, 81)],
        [("north", 0, 41)],
        [("north", 0, 5), ("east", 5, 6), ("north", 6, 11)],
    ]
    assert (rows[0].lang_pred, rows[0].score) == ("south", pytest.approx(50 / 80))


def test_handles_edge_case_and_long_texts(spark, profiles):
    long_mixed_text = f"{generate_language_text('north', 40_000)} {generate_language_text('south', 60_000)}"
    texts = [None, "", " \n", "12 + 3² 😀 _", "αβγ 漢字", long_mixed_text]
    rows = identify_texts(spark, profiles, texts)
    assert profiles.languages == ["north", "south", "east"]
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["north", "south"]
    assert [row.score for row in rows] == pytest.approx([0, 0, 0, 0, 1 / 3, 0.6])


def test_prediction_uses_only_text_and_preserves_all_rows(spark, profiles):
    rows = [(generate_language_text("south", 9), "north", "own", "own")] * 2
    docs = table(spark, "text string, lang string, labelled string, score string", rows)
    assert to_multiset(profiles.identify(docs), "lang_pred", "labelled") == to_multiset(
        [("south", "own")] * 2
    )


def test_handles_empty_inputs(spark, profiles):
    empty_profiles = train_language_profiles(
        table(spark, "text string, lang string", [])
    )
    assert [
        row.lang_pred for row in identify_texts(spark, empty_profiles, ["some words"])
    ] == ["und"]
    assert identify_texts(spark, profiles, []) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = predicted_languages(spark, medium_dir).join(labels, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.97
