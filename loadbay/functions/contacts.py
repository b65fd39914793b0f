"""Phone number and email address normalization for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName

_MIN_PHONE_DIGITS = 7


def phone_digits(phone: ColumnOrName) -> Column:
    """Return a phone number's digits, or null if they are too few or identical (a placeholder)."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    has_distinct_digits = F.replace(digits, F.substring(digits, 1, 1), F.lit("")) != ""
    return F.when((F.length(digits) >= _MIN_PHONE_DIGITS) & has_distinct_digits, digits)


def mailbox(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Return null if it has no '@'."""
    return F.when(F.contains(email, F.lit("@")), F.lower(F.trim(email)))
