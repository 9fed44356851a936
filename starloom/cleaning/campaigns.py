"""Cleaning rules for the marketing feeds: the current rules and the stricter legacy ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, concat, get, lit, split

from starloom.functions.dates import date_key, parse_date
from starloom.functions.numbers import first_int, first_number, parse_whole_int
from starloom.functions.text import trim, without_quotes
from starloom.operators.matching import get_latest_per_key
from starloom.operators.quality import normalize_text

# Fields in each line of the campaign file, after the leading index.
CAMPAIGN_FIELDS = ["campaign_id", "campaign_name", "campaign_description", "discount"]


def type_order_campaigns(raw: DataFrame) -> DataFrame:
    """Cast the order campaign columns to their types; `availed` is 1 if the offer was used."""
    return _with_offer_dates(
        normalize_text(raw, ["order_id", "campaign_id"]), "date_key"
    ).withColumn("availed", parse_whole_int("availed"))


def parse_campaigns(lines: DataFrame) -> DataFrame:
    """Parse the tab-separated campaign file and keep each campaign's last line.

    The file's quoting is malformed, so it is split as plain text. The header and lines with too few
    fields are dropped.
    """
    header_row_no = lines.agg(F.min("row_no")).scalar()
    fields_df = _split_fields(
        lines.where(col("row_no") > header_row_no), btrim(trim("line_text"), lit('"'))
    )
    campaigns_df = (
        normalize_text(fields_df.where("discount IS NOT NULL"), CAMPAIGN_FIELDS[:3])
        .withColumn("discount_pct", first_int("discount"))
        .drop("discount")
    )
    return get_latest_per_key(campaigns_df, ["campaign_id"], ["row_no"])


def parse_campaigns_legacy(lines: DataFrame) -> DataFrame:
    """Parse campaigns with the legacy rules: detect data rows by id and keep fractional discounts."""
    campaigns_df = (
        _split_fields(lines, col("line_text"))
        .where(col("campaign_id").contains("CAMPAIGN"))
        .withColumn("discount_pct", first_number("discount"))
        .withColumn("campaign_key", concat("campaign_id", lit("-1")))
        .drop("discount")
    )
    return get_latest_per_key(campaigns_df, ["campaign_id"], ["row_no"])


def cast_order_campaigns_legacy(raw: DataFrame) -> DataFrame:
    """Cast order campaigns with the legacy rules, leaving ids and `availed` as untrimmed text."""
    offers_df = normalize_text(raw, untrimmed=["order_id", "campaign_id", "availed"])
    return _with_offer_dates(offers_df, "transaction_date_key")


def _split_fields(lines: DataFrame, line_col: Column) -> DataFrame:
    fields = [
        get("parts", i).alias(name) for i, name in enumerate(CAMPAIGN_FIELDS, start=1)
    ]
    return (
        lines.withColumn("parts", split(line_col, "\t"))
        .select("row_no", *fields)
        .withColumn("campaign_description", without_quotes("campaign_description"))
    )


def _with_offer_dates(offers_df: DataFrame, date_key_col: str) -> DataFrame:
    return offers_df.withColumn(
        "transaction_date", parse_date("transaction_date")
    ).select(
        "order_id",
        "campaign_id",
        "transaction_date",
        date_key("transaction_date").alias(date_key_col),
        first_int("estimated_arrival").alias("estimated_arrival_days"),
        "availed",
    )
