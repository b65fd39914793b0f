"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum
confirms them, and context keywords raise or lower the score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.expressions import between, let, offsets, prefix_scan, span_fields

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.2


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        hint: A cheap prefilter pattern that every match contains. Texts without it are skipped.
        pattern: The regex for candidates, matched left to right without overlap.
        confirm: Validates a match. Invalid matches are dropped without retrying a shorter match.
        score: The base score of a valid match, before context adjustments.
        supporting: Context keywords that raise the score, separated by ``|``.
        doubting: Context keywords that lower the score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "example|sample|dummy"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(_has_digit_count(13, 19)(match), checksum % 10 == 0).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN length and mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(acc: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _looks_like_secret(match: Column) -> Column:
    has_enough_unique_chars = F.size(F.array_distinct(F.split(match, ""))) >= 10
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & has_enough_unique_chars


# The patterns use possessive quantifiers and match only from the start of a character run. They
# find the same matches as the naive patterns, in linear time and with no stack overflow on long runs.
EMAIL = Recognizer(
    "email",
    hint="@",
    pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    confirm=lambda match: F.lit(True),
    score=0.9,
    supporting="e-?mail|mailto|contact|write",
)
IP = Recognizer(
    "ip",
    hint=r"\.[0-9]",
    pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    confirm=_is_ipv4_address,
    score=0.7,
    supporting="ip|address|host|server|client",
    doubting="version|release|section",
)
CARD = Recognizer(
    "card",
    hint=r"[0-9](?:[\x20-]?[0-9]){12}",
    pattern=r"[0-9](?:[\x20-]?[0-9])++",
    confirm=_is_card,
    score=0.8,
    supporting="card|credit|debit|payment|expires",
    doubting="order|tracking|serial|isbn",
)
PHONE = Recognizer(
    "phone",
    hint=r"\+[0-9]",
    pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
    confirm=_has_digit_count(9, 15),
    score=0.75,
    supporting="phone|telephone|tel|mobile|call|fax",
)
IBAN = Recognizer(
    "iban",
    hint="[A-Z]{2}[0-9]{2}",
    pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    confirm=_is_iban,
    score=0.85,
    supporting="iban|account|bank|transfer",
)
# The next three have no checksum, and reach the default threshold only with a supporting keyword.
SSN = Recognizer(
    "ssn",
    hint="-[0-9]{4}",
    pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    confirm=_is_issued_ssn,
    score=0.3,
    supporting="ssn|social security|taxpayer",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    hint="[-.][0-9]{4}",
    pattern=r"(?<![\d+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?!\d)",
    confirm=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
    score=0.3,
    supporting=PHONE.supporting,
)
SECRET = Recognizer(
    "secret",
    hint="[0-9]",
    pattern=r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
    confirm=_looks_like_secret,
    score=0.3,
    supporting="token|secret|password|key|apikey|bearer",
    doubting="commit|checksum|digest",
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, LOCAL_PHONE, SECRET)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column with the validated spans of ``text`` that score at least ``min_score``.

    Each span has ``kind``, ``score``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), plus the equivalent byte offsets. Spans are ordered by recognizer, then by start;
    spans of different kinds may overlap. Context alone never lowers an email address, IP address,
    card number, international phone number or IBAN below the default threshold.

    All rows are preserved, including duplicates. Null or empty texts have no spans, and texts are
    scanned in full regardless of length.
    """
    return docs.withColumn(
        "pii", _find_all_spans(F.col("text").cast("string"), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first span. Null texts stay
    null, and all other columns are unchanged.
    """
    text = F.col("text").cast("string")
    sorted_spans = F.sort_array(
        F.transform(
            _find_all_spans(text, recognizers, min_score),
            lambda span: F.struct(
                *(span[f].alias(f) for f in ("byte_start", "byte_end", "kind"))
            ),
        )
    )

    def redact(spans: Column) -> Column:
        max_ends = prefix_scan(spans["byte_end"], lambda acc, x: F.greatest(acc, x))
        mask_inputs = F.struct(
            text.cast("binary").alias("utf8"), max_ends.alias("reached")
        )
        redacted = let(
            mask_inputs, lambda args: _mask_spans(args["utf8"], spans, args["reached"])
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn("text", let(sorted_spans, redact))


def _mask_spans(utf8: Column, spans: Column, max_ends: Column) -> Column:
    """Replace spans with placeholders. ``max_ends[i]`` is the maximum end of spans before span i."""

    def mask_span(span: Column, index: Column) -> Column:
        preceding_text = between(utf8, max_ends[index], span["byte_start"])
        placeholder = F.format_string("[%s]", F.upper(span["kind"]))
        return F.when(
            span["byte_start"] >= max_ends[index], F.concat(preceding_text, placeholder)
        )

    trailing_text = between(utf8, F.element_at(max_ends, -1), F.length(utf8))
    return F.concat(F.array_join(F.transform(spans, mask_span), ""), trailing_text)


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_kind = [
        F.when(text.rlike(rec.hint), _find_spans(text, rec)) for rec in recognizers
    ]
    spans = F.flatten(F.array_compact(F.array(*spans_by_kind)))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return an array with a span for each valid match, and nulls for invalid matches and gaps.

    Spark does not report match positions, so offsets are computed from the cumulative lengths of
    the matches and the gaps between them.
    """
    gaps = F.split(text, recognizer.pattern)
    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.array(gap, match))

    def build_spans(segments: Column, positions: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            score = _score_match(recognizer, segments[index - 1], segments[index + 1])
            kind = F.lit(recognizer.kind).alias("kind")
            span = F.struct(kind, score.alias("score"), *span_fields(positions, index))
            return F.when(index % 2 == 1, F.when(recognizer.confirm(match), span))

        return F.transform(segments, build_span)

    return let(
        F.array_compact(F.flatten(pairs)),
        lambda segments: let(
            offsets(segments), lambda positions: build_spans(segments, positions)
        ),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.substring(before, -_CHARS_BEFORE, _CHARS_BEFORE),
        F.substring(after, 1, _CHARS_AFTER),
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    adjustment = _SUPPORT * has_keyword(recognizer.supporting) - _DOUBT * has_keyword(
        recognizer.doubting
    )
    return F.round(F.least(adjustment + recognizer.score, F.lit(1.0)), 2)
