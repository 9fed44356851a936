"""Dashboard measures, pre-aggregated into one small table for BI tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, zeroifnull

from starloom.functions.money import TOTAL_TYPE, safe_divide
from starloom.operators.rollups import compute_subtotals
from starloom.plans.dimensions import UNKNOWN
from starloom.plans.star import open_star_schema
from starloom.sources.files import resolve_output_folder
from starloom.sources.tables import write_table

# Dashboard tab -> breakdown name -> SQL grouping expression over the order fact.
TAB_GROUPINGS = {
    "executive": {"total": "'all'", "month": "date_key div 100"},
    "campaigns": {"campaign": "campaign_id"},
    "orders": {
        "promised_days": "estimated_arrival_days",
        "delivery": "CASE delay_in_days > 0 WHEN true THEN 'delayed' WHEN false THEN 'on time' END",
    },
    "merchants_and_staff": {
        "merchant_state": "merchant_state",
        "job_level": "staff_job_level",
    },
    "users": {"user_type": "user_type", "user_state": "user_state"},
}


def refresh_dashboard_measures(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write order, revenue, offer uptake and delay measures per tab, breakdown and `slice`.

    The order fact is scanned once and pre-aggregated to one row per order before being exploded
    across the breakdowns. The slices of every breakdown sum to the same total revenue.
    """
    breakdowns = [
        (tab, *grouping)
        for tab, groupings in TAB_GROUPINGS.items()
        for grouping in groupings.items()
    ]
    slice_values = array(
        *(F.expr(f"nvl(string({expr}), '{UNKNOWN}')") for _, _, expr in breakdowns)
    )

    def build_slices(values: Column) -> Column:
        slices = (
            {"tab": lit(tab), "breakdown": lit(name), "slice": values[index]}
            for index, (tab, name, _) in enumerate(breakdowns)
        )
        return array(
            *(struct(*(v.alias(k) for k, v in fields.items())) for fields in slices)
        )

    counters = {
        "fact_rows": lit(1),
        "availed_rows": F.expr("int(availed_flag = 1)"),
        "reported_rows": F.expr("int(delay_in_days IS NOT NULL)"),
        "delayed_rows": F.expr("int(delay_in_days > 0)"),
    }
    attributes = ("merchant_state", "staff_job_level", "user_type", "user_state")
    orders = open_star_schema(spark, folder).orders(*attributes).withColumns(counters)
    sum_columns = ["order_amount", "discount_amount", *counters]
    gross, discount = (
        zeroifnull(column).cast(TOTAL_TYPE) for column in sum_columns[:2]
    )
    measures = compute_subtotals(
        orders, slice_values, build_slices, {"order_count": "order_id"}, sum_columns
    ).select(
        "tab",
        "breakdown",
        "slice",
        "order_count",
        gross.alias("gross_amount"),
        discount.alias("discount_amount"),
        (gross - discount).cast(TOTAL_TYPE).alias("net_amount"),
        safe_divide("availed_rows", "fact_rows").alias("availed_share"),
        safe_divide("delayed_rows", "reported_rows").alias("delayed_share"),
        safe_divide(gross - discount, "order_count").alias("mean_order_value"),
    )
    return write_table(
        measures, f"{resolve_output_folder(spark, output_dir)}/exports/dashboard"
    ).rows
