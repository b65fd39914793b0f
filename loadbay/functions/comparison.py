"""Exact and case-insensitive string comparison modes."""

from collections.abc import Iterable
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadbay.functions import ColumnOrName, as_column, quoted


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces, preserving accents, tabs and leading spaces."""
    return F.lower(F.rtrim(text))


class Comparison(Enum):
    """String comparison mode for filters, joins, grouping and max aggregations.

    ``EXACT`` compares code points. ``FOLDED`` ignores case and trailing spaces, as a
    case-insensitive source database does. It uses explicit keys instead of a Spark collation,
    because a collation does not define which spelling of a value is returned for a group.
    """

    EXACT = "exact"
    FOLDED = "folded"

    def key(self, text: ColumnOrName) -> Column:
        """Return the comparison key. Keys match if and only if the strings compare as equal."""
        return as_column(text) if self is Comparison.EXACT else normalize_text(text)

    def key_sql(self, df: DataFrame, name: str) -> str:
        """Return the comparison key as a SQL expression, for a column of any type."""
        if self is Comparison.FOLDED and isinstance(
            df.schema[name].dataType, StringType
        ):
            return f"lower(rtrim({quoted(name)}))"
        return quoted(name)

    def is_in(self, text: ColumnOrName, values: Iterable[str]) -> Column:
        """Check whether the text equals any of ``values``. Null input returns null."""
        return self.key(text).isin([self._constant(value) for value in values])

    def like_any(self, text: ColumnOrName, patterns: Iterable[str]) -> Column:
        """Check whether the text matches any SQL ``LIKE`` pattern. Null input returns null."""
        key = self.key(text)
        return reduce(
            or_,
            (key.like(self._constant(pattern)) for pattern in patterns),
            F.lit(False),
        )

    def max(self, text: ColumnOrName) -> Column:
        """Aggregate a group to its maximum non-null string, preserving the original spelling."""
        if self is Comparison.EXACT:
            return F.max(text)
        return F.max(_normalized_sort_key(text))["spelling"]

    def greatest(self, *columns: ColumnOrName) -> Column:
        """Return the greatest non-null string across columns, preserving the original spelling."""
        if self is Comparison.EXACT:
            return F.greatest(*columns)
        return F.greatest(*map(_normalized_sort_key, columns))["spelling"]

    def _constant(self, value: str) -> str:
        return value if self is Comparison.EXACT else value.rstrip(" ").lower()


def _normalized_sort_key(text: ColumnOrName) -> Column:
    """Build a sort key that orders by normalized text and breaks ties by the original spelling."""
    text = as_column(text)
    return F.when(
        text.isNotNull(),
        F.struct(normalize_text(text).alias("key"), text.alias("spelling")),
    )


EXACT = Comparison.EXACT
FOLDED = Comparison.FOLDED
