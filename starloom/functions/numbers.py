"""Parse numbers from free text. Invalid or out-of-range values return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    rtrim,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from starloom.functions.text import extract_full_match

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC_PATTERN = _DECIMAL_PATTERN + "[eE][+-]?[0-9]++"


def first_int(text: Column | str) -> Column:
    """Extract the first ASCII integer, ignoring its sign: '13days' -> 13, '3-5 days' -> 3."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def first_number(text: Column | str) -> Column:
    """Extract the first unsigned number, including any fractional part: '12.5%' -> 12.5."""
    return regexp_substr(text, lit(r"[0-9]+(?:\.[0-9]+)?")).try_cast("double")


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse the entire string as a decimal, rounding half away from zero."""
    decimal_type = f"decimal({precision},{scale})"
    scientific = extract_full_match(text, _SCIENTIFIC_PATTERN)
    magnitude = F.abs(scientific.try_cast("double"))
    # Exact arithmetic on an exponent like 1e-999999999 would stall the task, so bound it first.
    bounded = when(magnitude < 1e-39, "0").when(magnitude < 1e39, scientific)
    return coalesce(extract_full_match(text, _DECIMAL_PATTERN), bounded).try_cast(
        decimal_type
    )


def parse_rounded_int(text: Column | str) -> Column:
    """Parse a number and round it to an int: '3.0' -> 3, '2.5' -> 3."""
    return parse_decimal(text, 10, 0).try_cast("int")


def parse_whole_int(text: Column | str) -> Column:
    """Parse a whole number, rejecting fractional values: '1.0' -> 1, '0.5' -> null."""
    mantissa = regexp_extract(text, "[0-9.]+", 0)
    significant_digits = length(rtrim(translate(mantissa, ".", ""), lit("0")))
    exponent = regexp_substr(text, lit("(?<=[eE])[+-]?[0-9]+")).try_cast("double")
    integer_digits = length(substring_index(mantissa, ".", 1)) + zeroifnull(exponent)
    is_integer = significant_digits <= greatest(integer_digits, lit(0))
    return when(is_integer, parse_rounded_int(text))
