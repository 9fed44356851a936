"""Tests for text normalization and parsing expressions. All inputs are synthetic, many deliberately malformed."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.functions import dates, money, numbers, text


@pytest.fixture
def check(spark):
    def check_function(function, expected, input_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert dict(df.select("value", function("value")).collect()) == expected

    return check_function


def test_missing_value_markers_become_null(check):
    missing = dict.fromkeys([None, "", " \t", "nan", "\xa0NaN", "None\n"])
    unchanged = {
        value: value for value in ["NONE", "null", "nano", "!", "~", "é", "a b", "​x"]
    }
    check(
        text.trimmed_or_null,
        {**missing, **unchanged, " a　": "a", "é ": "é", "a\x85": "a"},
    )
    check(text.untrimmed_or_null, {**missing, **unchanged, " a　": " a　"})


def test_all_whitespace_characters_are_trimmed_and_collapsed(check):
    padded = [
        value for space in text.WHITE_SPACE for value in (space + "x", "x" + space)
    ]
    check(text.trimmed_or_null, dict.fromkeys(padded, "x"))
    check(text.squeeze, {"a" + text.WHITE_SPACE + "b": "a b"})


def test_strips_quotes(check):
    check(text.without_quotes, {' ""It\'s""\t on ': "Its on", None: None})
    check(
        text.unquote_name,
        {" \"'A  B'\" ": "A B", "'\"A\"'": '"A"', '" A "': " A ", '""': None},
    )


def test_formats_phone_numbers(check):
    expected = {
        "+1 (743) 555-0124": "743-555-0124",
        "743.555.0124": "743-555-0124",
        "1435550124": "143-555-0124",
        "27435550124": "27435550124",
        "743-555-0124 x12": "743555012412",
        "５５５": None,
        None: None,
    }
    check(text.format_phone, expected)


def test_ids_are_zero_padded_but_never_truncated(check):
    unchanged = {
        value: value for value in ["STAFF0000012", "staff7", "STAFF", "STAFF7\n", None]
    }
    check(
        lambda column: text.pad_id(column, "STAFF"),
        {"STAFF7": "STAFF00007", **unchanged},
    )


def test_extracts_first_number_from_free_text(check):
    invalid = {"2147483648": None, "soon": None, "٣": None}
    check(numbers.first_int, {"3-5 days": 3, "-4days": 4, "0" * 30 + "7": 7, **invalid})
    check(numbers.first_number, {"12.5%": 12.5, "-3.": 3.0, ".5": 5.0, "ask": None})


def test_numeric_parsing_matches_exact_decimal_arithmetic(check):
    rng = random.Random(0)
    texts = {"".join(rng.choices("0011559.-+e ", k=size % 8)) for size in range(4000)}
    texts |= {
        "1e-999999999",
        "1e999999999",
        "0e999",
        "0." + "0" * 60 + "1",
        "inf",
        "1d",
        "0x1",
    }
    number_pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?")
    exact = {
        t: Decimal(t) if number_pattern.fullmatch(t.strip()) else None for t in texts
    }

    def round_or_none(value, step, limit):
        if value is None or value.copy_abs() >= limit - Decimal(step) / 2:
            return None
        return value.quantize(Decimal(step), ROUND_HALF_UP)

    expected_ints = {t: round_or_none(value, "1", 2**31) for t, value in exact.items()}
    expected_decimals = {
        t: round_or_none(value, "0.01", 10**4) for t, value in exact.items()
    }
    check(lambda column: numbers.parse_decimal(column, 6, 2), expected_decimals)
    check(numbers.parse_rounded_int, expected_ints)
    check(
        numbers.parse_whole_int,
        {t: n if n == exact[t] else None for t, n in expected_ints.items()},
    )


def test_parses_only_valid_dates_in_supported_format(check):
    invalid = [
        "2022-02-30",
        "2023-02-29",
        "0000-00-00",
        "9999-12-31",
        "1677-12-31",
        "2262-01-01",
        "03/25/2022",
        "2022-3-1",
        "2022-03-01 24:00:00",
        "2022-03-01T10:00:00Z",
        "2022-03-01 10:00",
    ]
    valid = {
        "\t2024-02-29 ": datetime(2024, 2, 29),
        "1678-01-01T00:00:01": datetime(1678, 1, 1, 0, 0, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    check(dates.parse_timestamp, {**dict.fromkeys(invalid), **valid})
    check(
        dates.parse_date,
        {**dict.fromkeys(invalid), **{t: v.date() for t, v in valid.items()}},
    )


def test_date_keys(check):
    check(dates.date_key, {date(1925, 12, 3): 19251203, None: None}, "date")
    check(dates.key_to_date, {19251203: date(1925, 12, 3), None: None}, "int")
    check(dates.key_to_month, {19251203: 192512}, "int")


def test_half_cents_round_away_from_zero(spark):
    df = spark.sql("VALUES (0.10, 5), (-0.10, 5), (0.09, 5) AS t(amount, percent)")
    discounts = [
        row[0] for row in df.select(money.percent_of("amount", "percent")).collect()
    ]
    assert discounts == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]
