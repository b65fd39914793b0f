"""String cleaning and text metrics.

These functions treat null, the empty string and placeholders such as 'Unknown' as distinct values.
Only U+0020 counts as a space; tabs and non-breaking spaces are treated as content.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName, as_column
from loadbay.functions.comparison import EXACT, Comparison

QUOTE = '"'


def to_text(value: ColumnOrName, width: int | None = None) -> Column:
    """Cast a value to a string, truncating it to ``width`` characters if given."""
    text = as_column(value).cast("string")
    return text if width is None else F.substring(text, 1, width)


def double_quotes(text: ColumnOrName) -> Column:
    """Escape double quotes by doubling them, as the CRM loader expects."""
    return F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2))


def undouble_quotes(text: ColumnOrName) -> Column:
    """Unescape quotes that were escaped by ``double_quotes``."""
    return F.replace(text, F.lit(QUOTE * 2), F.lit(QUOTE))


def remove_token(text: ColumnOrName, token: str) -> Column:
    """Remove every occurrence of the substring ``token``."""
    return F.replace(text, F.lit(token), F.lit(""))


def text_length(text: ColumnOrName) -> Column:
    """Return the required database column width in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Trim trailing spaces and left-pad with zeros to ``width``.

    Longer text returns null, because ``lpad`` alone would truncate it and could cause a false match.
    """
    return F.when(text_length(text) <= width, F.lpad(F.rtrim(text), width, "0"))


def blank_fallback(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Trim the text, using ``fallback`` if the result is empty. Nulls are preserved."""
    trimmed = F.trim(text)
    return F.when(trimmed == "", as_column(fallback)).otherwise(trimmed)


def blank_sentinel(
    text: ColumnOrName,
    equals: Iterable[str] = (),
    like: Iterable[str] = (),
    compare: Comparison = EXACT,
) -> Column:
    """Replace placeholders, given as values or ``LIKE`` patterns, with ''. Nulls are preserved."""
    is_placeholder = compare.is_in(text, equals) | compare.like_any(text, like)
    return F.when(is_placeholder, "").otherwise(as_column(text))


def null_if_in(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Replace any of ``values`` with null."""
    text = as_column(text)
    return F.when(~text.isin(list(values)), text)


def join_sorted(values: ColumnOrName, separator: str) -> Column:
    """Concatenate a string array in code point order. Return null if the array is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def character_grams(text: ColumnOrName, length: int) -> Column:
    """Return all distinct character n-grams of the given length."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
    )


def jaccard(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values, or 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(one, other))
    return intersection_size / F.greatest(
        F.size(one) + F.size(other) - intersection_size, F.lit(1)
    )


def text_digest(columns: Iterable[ColumnOrName]) -> Column:
    """Hash string columns with SHA-256 truncated to 128 bits, encoding field boundaries and nulls."""
    parts = (
        F.concat(F.octet_length(column).cast("string"), F.lit(":"), column)
        for column in columns
    )
    payload = F.concat_ws("", *(F.coalesce(part, F.lit("-")) for part in parts))
    return F.unhex(F.substring(F.sha2(payload, 256), 1, 32))
