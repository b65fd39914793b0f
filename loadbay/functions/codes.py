"""Expressions that map source codes and 0/1 flags to conditions and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName, as_column
from loadbay.functions.comparison import EXACT, Comparison


def flag_equals(flag: ColumnOrName, value: int) -> Column:
    """Check whether a flag equals ``value``. Null gives false, so the result is safe to negate."""
    return F.equal_null(flag, F.lit(value))


def flag_label(flag: ColumnOrName, zero_label: str, other_label: str) -> Column:
    """Return ``zero_label`` if the flag is 0 and ``other_label`` otherwise, including for null."""
    return F.when(as_column(flag) == 0, zero_label).otherwise(other_label)


def decode(
    code: ColumnOrName,
    labels: Mapping[str, str],
    default: str | None = None,
    compare: Comparison = EXACT,
) -> Column:
    """Map a code to its label, using ``default`` for null and unmapped codes."""
    matches = [
        F.when(compare.is_in(code, [known_code]), label)
        for known_code, label in labels.items()
    ]
    return F.coalesce(*matches, F.lit(default).cast("string"))


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first true condition, or ``default`` if none is true."""
    matches = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*matches, F.lit(default).cast("string"))
