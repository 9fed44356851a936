"""Schemas and readers for the raw tables.

Values are untyped strings from the departments' exports. Where order matters, each row stores its
source position, and rows sort by `source_file` (by code point), then `row_no`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.files import exists

FILE_ORDER = ["source_file", "row_no"]

RAW_SCHEMAS = {
    "raw_orders": """source_file string, row_no bigint, order_id string, user_id string,
        estimated_arrival string, transaction_date string""",
    "raw_line_products": """source_file string, row_no bigint, order_id string,
        product_id string, product_name string""",
    "raw_line_prices": """source_file string, row_no bigint, order_id string, price string,
        quantity string""",
    "raw_order_merchants": """source_file string, row_no bigint, order_id string,
        merchant_id string, staff_id string""",
    "raw_order_delays": "order_id string, delay_in_days string",
    "raw_order_campaigns": """transaction_date string, campaign_id string, order_id string,
        estimated_arrival string, availed string""",
    "raw_campaign_lines": "row_no bigint, line_text string",
    "raw_products": """row_no bigint, product_id string, product_name string,
        product_type string, price string""",
    "raw_user_files": """source_file string, row_no bigint, user_id string, name string,
        creation_date string, birthdate string, gender string, street string, state string,
        city string, country string, device_address string, user_type string, job_title string,
        job_level string, credit_card_number string, issuing_bank string""",
    "raw_merchants": """row_no bigint, merchant_id string, creation_date string, name string,
        street string, state string, city string, country string, contact_number string""",
    "raw_staff": """row_no bigint, staff_id string, name string, job_level string, street string,
        state string, city string, country string, contact_number string, creation_date string""",
    "landing_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
}

# Regex patterns for each raw table's source file names, excluding the extension.
FILE_NAME_PATTERNS = {
    "raw_orders": "order_data_[^/]*",
    "raw_line_products": "line_item_data_products[^/]*",
    "raw_line_prices": "line_item_data_prices[^/]*",
    "raw_order_merchants": "order_with_merchant_data[^/]*",
    "raw_order_delays": "order_delays[^/]*",
    "raw_order_campaigns": "transactional_campaign_data[^/]*",
    "raw_campaign_lines": "campaign_data[^/]*",
    "raw_products": "product_list[^/]*",
    "raw_user_files": "user_data|user_job|user_credit_card",
    "raw_merchants": "merchant_data[^/]*",
    "raw_staff": "staff_data[^/]*",
}

# Maps column names to source header names where the two differ.
HEADER_NAMES = {
    "estimated_arrival": "estimated arrival",
    "delay_in_days": "delay in days",
}

# Streams process a backlog in micro-batches of this many input bytes, each committed separately.
BATCH_BYTES_SETTING = "spark.starloom.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def get_raw_columns(table: str) -> list[str]:
    """Return the column names of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[table]).names


def get_source_columns(table: str) -> list[str]:
    """Return the columns read from a raw table's source files, excluding row position metadata."""
    return [column for column in get_raw_columns(table) if column not in FILE_ORDER]


def raw_path(input_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a folder."""
    return f"{input_dir}/{table}.parquet"


def read_raw(
    spark: SparkSession, input_dir: str, table: str, optional: bool = False
) -> DataFrame:
    """Read a raw table. If it is missing, return an empty DataFrame when `optional`, else raise."""
    path = raw_path(input_dir, table)
    if optional and not exists(spark, path):
        return spark.createDataFrame([], RAW_SCHEMAS[table]).limit(0)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def stream_raw(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a raw table as a streaming file source."""
    if not exists(spark, raw_path(input_dir, table)):
        raise FileNotFoundError(raw_path(input_dir, table))
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source accepts a single file only through a glob, hence the braces.
    return reader.parquet(raw_path(input_dir, "{" + table + "}"))
