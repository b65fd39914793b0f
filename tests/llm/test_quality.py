import re
from collections import Counter

from pyspark.sql import functions as F

from loadbay.llm.quality import QualityThresholds, apply_quality_rules, evaluate_quality
from loadbay.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    word_ngrams,
    split,
    table,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"
LIMITS = QualityThresholds(line_documents=2, line_percent=10, fewest_words=3)


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\nA\na \na\r\n#*$%&|<>!",
        random_text(1, 49),
        random_text(1, 50),
    ]
    texts += [
        f"{random_text(2, 15)} {random_text(3, size)} {random_text(2, 15)}"
        for size in (29, 30)
    ]
    texts += [random_text(4, 300_000, 90).replace("w7 ", "\n")]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    actual = collect_by_id(evaluate_quality(table(spark, SCHEMA, rows)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][1:8] == (
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )


def test_removes_lines_only_above_per_host_document_frequency_thresholds(spark):
    cases = [
        ("a", "Page 1 of MENÜ\nown words of the first", "own words of the first"),
        ("a", "just as many words\n\n page 2  of menü\r", "just as many words\n"),
        ("a", "page 3 of menü\nrather few here\npage 3 of menü", None),
        ("b", "page 1 of menü\nx", "page 1 of menü\nx"),
        ("b", "page 1 of menü\ny", "page 1 of menü\ny"),
        *[("b", "a text copied often", "a text copied often")] * 5,
        *(
            (None, f"footer\nwithout a host {word}", f"without a host {word}")
            for word in "xyz"
        ),
        *(("big", f"rare line\n{word}", f"rare line\n{word}") for word in "xyz"),
        *(("big", f"text of {'x' * n}", f"text of {'x' * n}") for n in range(1, 28)),
        ("a", None, None),
    ]
    rows = [(doc_id, text, host) for doc_id, (host, text, _) in enumerate(cases)]
    docs = table(spark, SCHEMA, [*rows, rows[0], (None, "has no id at all", "a")])
    docs = docs.withColumns(
        dict.fromkeys(["removed_lines", "kept", "host"], F.lit("own"))
    )
    filtered_docs = apply_quality_rules(docs, limits=LIMITS)
    expected = [
        (n, cleaned_text, host, *["own"] * 3)
        for n, (host, _, cleaned_text) in enumerate(cases)
        if cleaned_text
    ]
    assert filtered_docs.columns == docs.columns and to_multiset(
        filtered_docs
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert apply_quality_rules(table(spark, SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir, sample_documents):
    actual = collect_by_id(quality_verdicts(spark, small_dir))
    for doc in sample_documents:
        expected = compute_expected_metrics(doc["text"])
        assert actual[doc["doc_id"]][1:8] == (*expected, not expected[-1])
