"""Schema definitions for the staging, dimension and fact tables."""

from __future__ import annotations

from dataclasses import dataclass

# Paired order lines enriched with order attributes. They are staged like a feed.
LINE_SOURCE = "line_source"
LINE_SOURCE_COLUMNS = {
    "order_id": "string",
    "line_number": "int",
    "product_id": "string",
    "product_name": "string",
    "user_id": "string",
    "merchant_id": "string",
    "staff_id": "string",
    "unit_price": "decimal(12,2)",
    "quantity": "int",
    "line_amount": "decimal(14,2)",
    "date_key": "int",
    "campaign_id": "string",
}


@dataclass(frozen=True)
class StagingTable:
    """A staging table definition: its source feed, entity id column and DDL schema."""

    feed: str
    id_column: str
    columns: str


STAGING_TABLES = {
    "user_data_all": StagingTable(
        "users",
        "user_id",
        """row_no bigint, user_id string, name string, creation_date timestamp_ntz,
        birthdate timestamp_ntz, gender string, street string, city string, state string,
        country string, device_address string, user_type string, job_title string,
        job_level string, credit_card_number string, issuing_bank string""",
    ),
    "product_list": StagingTable(
        "products",
        "product_id",
        """row_no bigint, product_id string, product_name string, product_type string,
        price decimal(10,2)""",
    ),
    "campaign_data": StagingTable(
        "campaigns",
        "campaign_id",
        "campaign_id string, campaign_name string, campaign_description string, discount_pct int",
    ),
    "staff_data": StagingTable(
        "staff",
        "staff_id",
        """row_no bigint, staff_id string, name string, job_level string, street string,
        state string, city string, country string, contact_number string,
        creation_date timestamp_ntz, staff_creation_date_key int""",
    ),
    "merchant_data": StagingTable(
        "merchants",
        "merchant_id",
        """row_no bigint, merchant_id string, name string, street string, state string,
        city string, country string, contact_number string, creation_date timestamp_ntz,
        merchant_creation_date_key int""",
    ),
    "orders_clean": StagingTable(
        "orders",
        "order_id",
        """order_id string, user_id string, transaction_date date, date_key int,
        estimated_arrival_days int""",
    ),
    "order_delays_clean": StagingTable(
        "order_delays", "order_id", "order_id string, delay_in_days int"
    ),
    "transactional_campaign_clean": StagingTable(
        "order_campaigns",
        "order_id",
        """order_id string, campaign_id string, transaction_date date, date_key int,
        estimated_arrival_days int, availed int""",
    ),
    "order_with_merchant_clean": StagingTable(
        "order_merchants",
        "order_id",
        "order_id string, merchant_id string, staff_id string",
    ),
    "fact_line_item_src": StagingTable(
        LINE_SOURCE,
        "order_id",
        ", ".join(
            f"{column} {data_type}" for column, data_type in LINE_SOURCE_COLUMNS.items()
        ),
    ),
}

# Maximum lengths, in characters, of the reporting database's staging columns.
LENGTH_LIMITS = {
    "user_data_all": {"user_id": 30, "name": 200, "street": 200},
    "orders_clean": {"order_id": 100, "user_id": 30},
    "product_list": {"product_id": 30, "product_name": 255},
    "campaign_data": {"campaign_id": 30, "campaign_name": 255},
    "staff_data": {"staff_id": 30, "name": 255, "street": 255},
    "merchant_data": {"merchant_id": 30, "name": 255, "street": 255},
    "fact_line_item_src": {"product_name": 255},
}

# Expected unique keys of the staging tables; duplicates abort a load or inflate the facts.
UNIQUE_KEYS = {
    "product_list": ["product_id", "product_name"],
    "campaign_data": ["campaign_id"],
    "orders_clean": ["order_id"],
    "order_delays_clean": ["order_id"],
    "transactional_campaign_clean": ["order_id"],
    "order_with_merchant_clean": ["order_id"],
}

# Later merges need the `creation_date` timestamp to order versions created on the same day.
_VALIDITY_DDL = """effective_from date, effective_to date, is_current boolean,
    creation_date timestamp_ntz"""
_CONTACT_DDL = (
    "street string, state string, city string, country string, contact_number string"
)
_MEMBERS_DDL = """user_key bigint, user_id string, user_version int,
    merchant_key bigint, merchant_id string, merchant_version int,
    staff_key bigint, staff_id string, staff_version int"""

DIMENSIONS = {
    "dim_campaign": """campaign_key bigint, campaign_id string, campaign_name string,
        campaign_description string, discount_pct int""",
    "dim_date": """date_key int, full_date date, day int, day_name string, month int,
        month_name string, quarter int, quarter_name string, year int, is_weekend boolean""",
    "dim_merchant": f"""merchant_key bigint, merchant_id string, version_no int, row_no bigint,
        name string, {_CONTACT_DDL}, {_VALIDITY_DDL}""",
    "dim_product": """product_key bigint, product_id string, product_name string,
        product_type string, price decimal(10,2), row_no bigint, is_late boolean""",
    "dim_staff": f"""staff_key bigint, staff_id string, version_no int, row_no bigint,
        name string, job_level string, {_CONTACT_DDL}, {_VALIDITY_DDL}""",
    "dim_user": f"""user_key bigint, user_id string, version_no int, member_kind string,
        row_no bigint, name string, gender string, birth_date_key int, creation_date_key int,
        street string, city string, state string, country string, user_type string,
        device_address string, job_title string, job_level string, credit_card_number string,
        issuing_bank string, {_VALIDITY_DDL}""",
}

# The columns that identify a dimension row independently of its surrogate key.
NATURAL_KEYS = {
    "dim_campaign": ["campaign_id"],
    "dim_date": ["full_date"],
    "dim_merchant": ["merchant_id", "version_no"],
    "dim_product": ["product_id", "product_name"],
    "dim_staff": ["staff_id", "version_no"],
    "dim_user": ["user_id", "version_no"],
}

# In load order. A stored fact also has a unique `<table>_key` and is partitioned by `month_key`.
FACTS = {
    "fact_line_item": f"""order_id string, line_number int, {_MEMBERS_DDL},
        product_key bigint, product_id string, product_name string, date_key int,
        unit_price decimal(12,2), quantity int, line_amount decimal(14,2)""",
    "fact_orders": f"""order_id string, {_MEMBERS_DDL}, date_key int,
        order_amount decimal(14,2), estimated_arrival_days int, delay_in_days int,
        campaign_key bigint, campaign_id string, availed_flag int, discount_pct int,
        discount_amount decimal(14,2)""",
    "fact_campaigns": """campaign_key bigint, campaign_id string,
        date_key int, offered_orders bigint, availed_orders bigint, gross_amount decimal(38,2),
        availed_amount decimal(38,2), discount_amount decimal(38,2)""",
}

# The upstream tables that each fact is built from and references.
FACT_DEPENDENCIES = {
    "fact_line_item": [
        "dim_date",
        "dim_merchant",
        "dim_product",
        "dim_staff",
        "dim_user",
    ],
    "fact_orders": ["fact_line_item", "dim_campaign"],
    "fact_campaigns": ["fact_orders"],
}

# The facts loaded on every refresh, mapped to their amount columns.
SALES_FACTS = {"fact_line_item": "line_amount", "fact_orders": "order_amount"}

STAR_TABLES = [*DIMENSIONS, *SALES_FACTS]


def key_column(table: str) -> str:
    """Return the surrogate key column name of a dimension or stored fact."""
    return table.removeprefix("dim_") + "_key"
