from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loadbay.functions import codes, contacts, dates, keys, text
from loadbay.functions.comparison import EXACT, FOLDED

# Phone numbers and email addresses are synthetic.
TEXT_CASES = {
    "double_quotes": (
        text.double_quotes,
        {'a"b': 'a""b', '""': '""""', "": "", None: None},
    ),
    "undouble_quotes": (
        text.undouble_quotes,
        {'a""b': 'a"b', '""""': '""', None: None},
    ),
    "remove_token": (
        lambda c: text.remove_token(c, "-1"),
        {"-1": "", "-12": "2", "21": "21"},
    ),
    "text_length": (
        text.text_length,
        {" a  ": 2, "a\t": 2, "\U0001f3ed": 1, None: None},
    ),
    "is_blank": (
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\xa0": False},
    ),
    "zero_pad": (
        lambda c: text.zero_pad(c, 4),
        {
            "1": "0001",
            "1 ": "0001",
            "": "0000",
            "1234": "1234",
            "12345": None,
            None: None,
        },
    ),
    "blank_fallback": (
        lambda c: text.blank_fallback(c, F.lit("42")),
        {" Acme ": "Acme", "  ": "42", "\t": "\t", None: None},
    ),
    "blank_sentinel": (
        lambda c: text.blank_sentinel(c, like=["0-%", "%Unknown"]),
        {
            "0-5": "",
            "10-5": "10-5",
            "7-Unknown": "",
            "7-unknown": "7-unknown",
            None: None,
        },
    ),
    "blank_sentinel_folded": (
        lambda c: text.blank_sentinel(c, ["Unknown"], ["%-None"], FOLDED),
        {"UNKNOWN  ": "", " unknown": " unknown", "a\n-NONE ": ""},
    ),
    "fixed_width": (
        lambda c: text.to_text(c, 3),
        {"abcd": "abc", "é": "é", None: None},
    ),
    "character_grams": (
        lambda c: text.character_grams(c, 3),
        {"ababa": ["aba", "bab"], "ab": [], "a\nb": ["a\nb"]},
    ),
    "decode": (
        lambda c: codes.decode(c, {"A": "1"}, "0"),
        {"A": "1", "a": "0", None: "0"},
    ),
    "decode_folded": (
        lambda c: codes.decode(c, {"A": "1"}, compare=FOLDED),
        {"a ": "1", " a": None, None: None},
    ),
    "concat_key": (
        lambda c: keys.concat_key(F.lit(7), c, separator="-"),
        {"x": "7-x", "": "7-", None: None},
    ),
    "job_address_key": (
        lambda c: keys.job_address_key([F.lit(" a "), c]),
        {" B\t": "J-aB\t", "": "J-a", None: None},
    ),
    "ship_address_key": (
        lambda c: keys.ship_address_key(F.lit("1 Main"), [c], F.lit("7")),
        {"X ": "D-1 MainX 7", None: "D-1 Main7"},
    ),
    "phone_digits": (
        contacts.phone_digits,
        {
            "(555) 010-12": "55501012",
            "555-01": None,
            "000-000-0000": None,
            "٥٥٥٠١٠١٢": None,
        },
    ),
    "mailbox": (
        contacts.mailbox,
        {" É@X.example ": "é@x.example", "none": None, None: None},
    ),
    "parse_short_date": (
        dates.parse_short_date,
        {"6/9/2024": date(2024, 6, 9), "02/29/2024": date(2024, 2, 29)}
        | dict.fromkeys(
            ["2/30/2024", "6/9/24", "6/9/2024 ", "1/1/0000", "Unknown", None]
        ),
    ),
}
# 02:30 on 2024-03-10 falls in the DST gap, so it does not exist in the test session's time zone.
GAP = datetime(2024, 3, 10, 2, 30, 59)
MIDNIGHT = datetime(2024, 3, 11)
TIME_CASES = {
    "hour_start": (
        dates.hour_start,
        {GAP: datetime(2024, 3, 10, 2), MIDNIGHT: MIDNIGHT},
    ),
    "week_start": (
        dates.week_start,
        {GAP: date(2024, 3, 4), MIDNIGHT: date(2024, 3, 11)},
    ),
    "last_cutoff_passed": (
        dates.last_cutoff_passed,
        {GAP: GAP.date(), MIDNIGHT: GAP.date()},
    ),
    "minutes_since": (
        lambda c: dates.minutes_since(dates.day_literal(date(2024, 3, 11)), c),
        {GAP: 150 - 1440, MIDNIGHT: 0, None: None},
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES | TIME_CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = (TEXT_CASES | TIME_CASES)[name]
    data_type = "string" if name in TEXT_CASES else "timestamp_ntz"
    inputs = (F.lit(value and str(value)).cast(data_type) for value in expected)
    assert list(spark.range(1).select(*map(function, inputs)).first()) == list(
        expected.values()
    )


def test_flag_label_treats_null_as_true(spark):
    labels = (
        codes.flag_label(F.lit(flag).cast("int"), "No", "Yes")
        for flag in (0, 1, 2, None)
    )
    assert list(spark.range(1).select(*labels).first()) == ["No", "Yes", "Yes", "Yes"]


@pytest.mark.parametrize(("compare", "greatest"), [(EXACT, "a"), (FOLDED, "B ")])
def test_max_and_greatest_use_comparison_mode_and_return_original_value(
    spark, compare, greatest
):
    values = [F.lit(value).cast("string") for value in ("a", "B", None, "B ")]
    df = spark.range(1).select(F.explode(F.array(*values)).alias("value"))
    assert df.agg(compare.max("value")).first()[0] == greatest
    assert spark.range(1).select(compare.greatest(*values)).first()[0] == greatest
