import hashlib
import random
import re

from pyspark.sql import functions as F

from loadbay.llm.pii import find_pii, redact_pii
from loadbay.llm.queries import personal_data_report
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, table
from tests.physical_plans import get_executed_plan
from tests.support import to_multiset

# All numbers, email addresses and tokens in this file are synthetic test data.
CARD = "4111 1111-1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
TOKEN = "0123456789abcdefghij01"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def find_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans_per_text(spark, texts, **options):
    rows_by_id = collect_by_id(find_pii(documents(spark, texts), **options))
    return [rows_by_id[doc_id].pii for doc_id in range(len(texts))]


def test_spans_match_reference_regexes_on_fuzzed_texts(spark):
    fragments = [
        CARD,
        "a@b.c",
        "@",
        ".",
        "_",
        "+",
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) 010-0199",
        " ",
    ]
    fragments += ["-", "😀é", "x", "\n", " order ", " version ", " sample "]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=12)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    detected_kinds = set()
    for text, spans in zip(texts, detect_spans_per_text(spark, texts)):
        actual_spans = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_RULES
        ]
        assert actual_spans == find_expected_spans(text)
        for span in spans:
            span_bytes = text.encode()[span.byte_start : span.byte_end]
            assert span_bytes.decode() == text[span.start : span.end]
            detected_kinds.add(span.kind)
    assert detected_kinds >= REFERENCE_RULES.keys()


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        CARD: [("card", 0.8)],
        f"Credit card: {CARD}": [("card", 1.0)],
        f"{CARD} is the order": [("card", 0.6)],
        f"card {'far ' * 20}{CARD}, discarded": [("card", 0.8)],
        f"card {CARD[:-1]}2": [],
        f"{IBAN}.": [("iban", 0.85)],
        f"bank {IBAN.replace(' ', '')}": [("iban", 1.0)],
        f"bank {IBAN.replace('82', '83')}": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789 or just 12 3-45-6789": [],
        "part 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.65)],
        f'api_key = "{TOKEN}"': [("secret", 0.65)],
        f"key of commit {TOKEN}": [],
    }
    actual = detect_spans_per_text(spark, list(expected))
    assert [[(s.kind, s.score) for s in spans] for spans in actual] == list(
        expected.values()
    )


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + " @", "+1" + " " * 300_000]
    texts += ["a@b" + ".c" * 200_000, "0" * 500 + ".0.0.0 " + "9" * 500 + ".1.1.1"]
    texts += ["é a@b.c " * 30_000]
    actual = detect_spans_per_text(spark, texts)
    assert list(map(len, actual)) == [0, 0, 0, 0, 1, 1, 30_000]
    assert (actual[-1][-1].start, actual[-1][-1].end) == (239_994, 239_999)


def test_redaction_merges_overlaps_and_preserves_rows_and_columns(spark):
    cases = [
        ("é a@b.c😀1.2.3.4", "é [EMAIL]😀[IP]"),
        ("to x@1.2.3.4.org, +1.202.55.101 99!", "to [EMAIL], [PHONE]!"),
        (f"{CARD}\n", "[CARD]\n"),
        *((text, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    docs = table(spark, "text string, pii string", cases).withColumn(
        "doc_id", F.lit(None)
    )
    assert to_multiset(redact_pii(docs)) == to_multiset(
        [(redacted, redacted, None) for _, redacted in cases]
    )
    assert find_pii(docs).columns == docs.columns
    assert redact_pii(docs.filter("false")).collect() == []


def test_query_matches_reference_regexes_without_python_udfs_or_shuffles(
    spark, small_dir, sample_documents
):
    report = personal_data_report(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))
    actual = collect_by_id(report)
    for doc in sample_documents:
        row, spans = actual[doc["doc_id"]], find_expected_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
