"""Date parsing and the star schema's integer date keys (yyyyMMdd, yyyyMM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, month, year

from starloom.functions.text import extract_full_match

# Matches the years 1678 to 2261. Others, such as 0000 and 9999, are treated as sentinel values.
_YEAR_PATTERN = (
    "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}(?:[ T]" + _TIME_PATTERN + ")?"


def parse_timestamp(text: Column | str) -> Column:
    """Parse yyyy-MM-dd with an optional HH:mm:ss as `timestamp_ntz`; null if invalid."""
    return extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse the same formats as `parse_timestamp`, dropping the time of day."""
    return extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("date")


def date_key(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMM integer key."""
    return year(day) * 100 + month(day)


def month_index(day: Column | str) -> Column:
    """Return the months since year 0, for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def key_to_date(key: str = "date_key") -> Column:
    """Convert a yyyyMMdd key to a date."""
    return expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def key_to_month(key: str = "date_key") -> Column:
    """Convert a yyyyMMdd key to a yyyyMM key."""
    return expr(f"int({key} div 100)")


def key_to_year(key: str = "date_key") -> Column:
    """Extract the year from a yyyyMMdd key."""
    return expr(f"int({key} div 10000)")
