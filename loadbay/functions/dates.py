"""Date and timestamp expressions.

Source timestamps have no time zone. These functions never use the session time zone, so results are
independent of it and of its daylight saving rules.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions import ColumnOrName, as_column

# Date format used by the warehouse's date dimension, e.g. 6/9/2024.
SHORT_DATE_FORMAT = "M/d/yyyy"
_SHORT_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"

_EPOCH = date(1970, 1, 1)
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def day_literal(day: date) -> Column:
    """Return a constant date column."""
    return F.make_date(F.lit(day.year), F.lit(day.month), F.lit(day.day))


def start_of_day(day: date | ColumnOrName) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return (day_literal(day) if isinstance(day, date) else as_column(day)).cast(
        "timestamp_ntz"
    )


def to_day(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def parse_short_date(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy date. Return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_SHORT_DATE_PATTERN), F.try_to_date(text, SHORT_DATE_FORMAT)
    )


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(to_day(moment)) + F.make_dt_interval(F.lit(0), F.hour(moment))


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(to_day(moment), "week")


def minutes_since(day: ColumnOrName, moment: ColumnOrName) -> Column:
    """Return the minutes from the start of ``day`` to a timestamp, rounded down."""
    days = F.datediff(to_day(moment), day).cast("bigint")
    return (days * 24 + F.hour(moment)) * 60 + F.minute(moment)


def last_cutoff_passed(moment: ColumnOrName) -> Column:
    """Return the latest date that starts strictly before a timestamp."""
    return to_day(as_column(moment) - F.expr(_MICROSECOND))


def to_local_time(moment: ColumnOrName, time_zone: str) -> Column:
    """Convert an instant to local time in ``time_zone``."""
    utc_time = start_of_day(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(moment)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def to_instant(local_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a local time in ``time_zone`` to an instant."""
    fields = (
        extract(local_time) for extract in (F.year, F.month, F.day, F.hour, F.minute)
    )
    return F.make_timestamp_ltz(
        *fields, F.extract(F.lit("SECOND"), local_time), F.lit(time_zone)
    )


def days_between(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    offsets = F.sequence(F.lit(0), F.lit((end_date - start_date).days))
    return F.transform(
        offsets, lambda offset: F.date_add(day_literal(start_date), offset)
    )
