"""String normalization for whitespace, missing values, names, phone numbers and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

# Tokens that represent a missing value in the departments' exports.
MISSING_TOKENS = ("", "nan", "NaN", "None")


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    return regexp_replace(text, WHITE_SPACE_CLASS + "+", " ")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trimmed_or_null(column: str) -> Column:
    """Return the trimmed value, or null if it is a missing-value token."""
    return _nullify_missing_tokens(column, keep_padding=False)


def untrimmed_or_null(column: str) -> Column:
    """Return the original value, or null if it trims to a missing-value token."""
    return _nullify_missing_tokens(column, keep_padding=True)


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches `pattern`, otherwise null."""
    padding = WHITE_SPACE_CLASS + "*+"
    return null_if_empty(regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1))


def without_quotes(text: Column | str) -> Column:
    """Remove all single and double quotes, then collapse and trim whitespace."""
    return trim(squeeze(translate(text, "\"'", "")))


def unquote_name(text: Column | str) -> Column:
    """Strip outer double quotes, then outer single quotes, and collapse whitespace."""
    return null_if_empty(squeeze(btrim(btrim(trim(text), lit('"')), lit("'"))))


def format_phone(text: Column | str) -> Column:
    """Format North American numbers as ddd-ddd-dddd; keep only the digits of other numbers."""
    digits = regexp_replace(text, "[^0-9]+", "")
    phone_pattern = r"\A1?([0-9]{3})([0-9]{3})([0-9]{4})\z"
    return null_if_empty(regexp_replace(digits, phone_pattern, "$1-$2-$3"))


def pad_id(text: Column | str, prefix: str, width: int = 5) -> Column:
    """Zero-pad the digits of an id such as STAFF700 to `width`; leave other ids unchanged."""
    digits = regexp_extract(text, rf"\A\Q{prefix}\E([0-9]{{1,{width}}})\z", 1)
    padded = concat(lit(prefix), lpad(null_if_empty(digits), width, "0"))
    return coalesce(padded, text)


def _nullify_missing_tokens(column: str, keep_padding: bool) -> Column:
    last_byte = f"substr(binary({column}), -1)"
    trimmed = f"btrim({column}, '{WHITE_SPACE}')"
    tokens = ",".join(MISSING_TOKENS)
    # Fast path: most values start and end with visible ASCII, and checking that is far cheaper
    # than trimming.
    # Use find_in_set because IN makes a wide table's generated code too large to JIT-compile.
    return expr(f"""CASE
            WHEN {column} > '!' AND {column} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'
                AND find_in_set({column}, '{tokens}') = 0 THEN {column}
            WHEN find_in_set({trimmed}, '{tokens}') = 0 THEN {column if keep_padding else trimmed}
        END""")
