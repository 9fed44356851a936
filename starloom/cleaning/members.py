"""Cleaning rules for the master data feeds: products, users, merchants and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    lit,
    lower,
    when,
)

from starloom.functions.dates import date_key, parse_timestamp
from starloom.functions.numbers import parse_decimal
from starloom.functions.text import format_phone, pad_id, trim, unquote_name
from starloom.operators.quality import normalize_text

# The business operates in one country; the source country column is unreliable.
COUNTRY = "United States"

# Known misspellings of product types, and the default type for paint, which arrives without one.
PRODUCT_TYPE_CORRECTIONS = {"toolss": "tools", "cosmetic": "cosmetics"}
PAINT_NAME = "bottle of paint"
PAINT_TYPE = "stationary and school supplies"

STAFF_PREFIX = "STAFF"

# The three row-aligned customer files, with the columns that each contributes.
USER_FILE = "user_data.csv"
USER_COLUMNS = [
    "user_id",
    "name",
    "creation_date",
    "birthdate",
    "gender",
    "street",
    "city",
    "state",
    "country",
    "device_address",
    "user_type",
]
USER_SIDE_FILES = {
    "user_job.csv": ["job_title", "job_level"],
    "user_credit_card.csv": ["credit_card_number", "issuing_bank"],
}

_ADDRESS_COLUMNS = ["street", "state", "city"]


def type_products(raw: DataFrame) -> DataFrame:
    """Correct known product type errors and cast the list price to decimal."""
    is_paint = col("product_name").rlike(f"(?i){PAINT_NAME}")
    return (
        normalize_text(raw, untrimmed=["product_id", "product_name", "product_type"])
        .replace(PRODUCT_TYPE_CORRECTIONS, subset=["product_type"])
        .withColumn(
            "product_type", coalesce("product_type", when(is_paint, PAINT_TYPE))
        )
        .withColumn("price", parse_decimal("price", 10, 2))
    )


def filter_user_file(raw: DataFrame, file_name: str) -> DataFrame:
    """Filter the combined customer feed to one source file."""
    return raw.where(col("source_file") == file_name)


def main_user_rows(raw: DataFrame) -> DataFrame:
    """Return the rows of the main customer file, which defines the user versions."""
    return filter_user_file(raw, USER_FILE).selectExpr("row_no", *USER_COLUMNS)


def merge_user_files(raw: DataFrame) -> DataFrame:
    """Join job and credit card data to each user version on row number, and validate the names.

    A user has one row per version, so the id can't be the join key. The name is the only way to
    check that the files are still aligned: `name_mismatch` is true if a side file is missing the
    row or has a different name.
    """
    users = normalize_text(main_user_rows(raw), untrimmed=USER_COLUMNS)
    users = users.withColumn("_mismatch", lit(False))
    for file_name, columns in USER_SIDE_FILES.items():
        side_df = filter_user_file(raw, file_name).selectExpr(
            "row_no", *columns, "name _name", "true _found"
        )
        name_differs = isnotnull("_name") & ~equal_null("_name", trim("name"))
        users = (
            users.join(
                normalize_text(side_df, ["_name"], untrimmed=columns), "row_no", "left"
            )
            .withColumn("_mismatch", expr("_mismatch OR _found IS NULL") | name_differs)
            .drop("_name", "_found")
        )
    is_student = col("job_title").rlike(r"(?i)\Astudent\z")
    return users.withColumns(
        {
            "creation_date": parse_timestamp("creation_date"),
            "birthdate": parse_timestamp("birthdate"),
            "country": lit(COUNTRY),
            "job_level": coalesce("job_level", when(is_student, "Student")),
            "name_mismatch": col("_mismatch"),
        }
    ).drop("_mismatch")


def type_merchants(raw: DataFrame) -> DataFrame:
    """Normalize the name, phone number and creation date of each merchant version."""
    merchants = normalize_text(
        raw, untrimmed=["merchant_id", "name", *_ADDRESS_COLUMNS]
    )
    unquoted_df = merchants.withColumn("name", unquote_name("name"))
    return _with_contact_details(unquoted_df, "merchant", ["name"])


def type_staff(raw: DataFrame) -> DataFrame:
    """Zero-pad staff ids and normalize the job level, phone number and creation date."""
    staff = normalize_text(
        raw, ["staff_id", "name", "job_level"], untrimmed=_ADDRESS_COLUMNS
    ).withColumns(
        {"staff_id": pad_id("staff_id", STAFF_PREFIX), "job_level": lower("job_level")}
    )
    return _with_contact_details(staff, "staff", ["name", "job_level"])


def _with_contact_details(
    versions: DataFrame, entity: str, entity_columns: list[str]
) -> DataFrame:
    return versions.withColumn(
        "creation_date", parse_timestamp("creation_date")
    ).select(
        "row_no",
        f"{entity}_id",
        *entity_columns,
        *_ADDRESS_COLUMNS,
        lit(COUNTRY).alias("country"),
        format_phone("contact_number").alias("contact_number"),
        "creation_date",
        date_key("creation_date").alias(f"{entity}_creation_date_key"),
    )
