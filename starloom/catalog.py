"""Job registry, grouped by area. A job takes a session and a folder, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.audits import constraints as constraint_audits
from starloom.audits import feeds as feed_audits
from starloom.audits import lines as line_audits
from starloom.audits import members as member_audits
from starloom.audits import orders as order_audits
from starloom.cleaning import jobs as cleaning
from starloom.incremental import line_fact, merchants, users
from starloom.incremental import refresh as incremental_refresh
from starloom.landing import cells, convert, ingest
from starloom.models import demand, product_types, recommendations, segments
from starloom.models import orders as order_models
from starloom.plans import (
    departments,
    drill,
    lines,
    orders,
    publish,
    refresh,
    staging,
    warehouse,
)
from starloom.reports import (
    ad_hoc,
    baskets,
    customers,
    dashboard,
    fulfilment,
    history,
    sales,
)
from starloom.streaming import landing as landing_streams
from starloom.streaming import lines as line_streams
from starloom.streaming import merchants as merchant_streams
from starloom.streaming import orders as order_streams

Job = Callable[..., DataFrame]

AREAS: dict[str, list[Job]] = {
    "Landing": [
        ingest.import_department_files,
        ingest.import_landing_files,
        ingest.ingest_mixed_format_orders,
        convert.convert_department_files,
        convert.convert_landing_files,
        cells.html_first_table_cells,
        cells.json_table_cells,
        cells.scan_order_csv_files,
    ],
    "Cleaning": [
        cleaning.clean_products,
        cleaning.clean_users,
        cleaning.clean_orders,
        cleaning.clean_line_products,
        cleaning.clean_line_prices,
        cleaning.clean_order_delays,
        cleaning.clean_order_campaigns,
        cleaning.clean_campaigns,
        cleaning.clean_order_merchants,
        cleaning.clean_merchants,
        cleaning.clean_staff,
        cleaning.legacy_clean_campaigns,
        cleaning.legacy_clean_order_campaigns,
        cleaning.export_cleaned_csv,
    ],
    "Warehouse": [
        departments.warehouse_from_department_files,
        refresh.warehouse_full_refresh,
        drill.warehouse_resume_after_stop,
        lines.build_line_item_source,
        lines.pair_lines_in_file_order,
        staging.load_staging_tables,
        warehouse.build_dim_date,
        warehouse.build_dim_campaign,
        warehouse.build_dim_product,
        warehouse.build_dim_user,
        warehouse.build_dim_merchant,
        warehouse.build_dim_staff,
        warehouse.load_fact_line_item,
        warehouse.load_fact_orders,
        warehouse.load_fact_campaigns,
        orders.load_order_totals_without_fanout,
        orders.dense_surrogate_keys,
        publish.publish_orders_to_database,
        publish.publish_warehouse_to_database,
    ],
    "Incremental loads": [
        incremental_refresh.refresh_incrementally,
        users.merge_user_versions,
        merchants.upsert_order_merchants,
        merchants.find_orders_to_rekey,
        line_fact.reload_fact_months,
    ],
    "Streams": [
        landing_streams.stream_landing_files,
        order_streams.stream_clean_orders,
        order_streams.stream_daily_orders,
        order_streams.stream_orders_user_lookup,
        order_streams.stream_orders_with_delays,
        merchant_streams.stream_latest_order_merchant,
        merchant_streams.stream_merchant_versions,
        line_streams.stream_pair_line_items,
    ],
    "Audits": [
        feed_audits.feed_quality_metrics,
        feed_audits.issue_reason_counts,
        feed_audits.approx_feed_profile,
        feed_audits.approx_hot_keys,
        constraint_audits.staging_constraint_check,
        constraint_audits.star_constraint_check,
        line_audits.line_pairing_audit,
        line_audits.product_match_report,
        line_audits.catalog_price_variance,
        line_audits.revenue_reconciliation,
        member_audits.late_arriving_members,
        member_audits.version_history_audit,
        member_audits.staff_id_padding_repair,
        member_audits.user_alignment_audit,
        order_audits.order_fanout_audit,
        order_audits.orphan_reference_audit,
        order_audits.order_feed_disagreements,
        order_audits.late_order_rows,
    ],
    "Reports": [
        ad_hoc.query_warehouse,
        dashboard.refresh_dashboard_measures,
        sales.sales_star_extract,
        sales.executive_monthly_kpis,
        sales.revenue_calendar_rollup,
        sales.daily_revenue_trend,
        sales.top_products_by_type,
        sales.campaign_performance,
        sales.approx_order_value_percentiles,
        fulfilment.order_delay_summary,
        fulfilment.merchant_scorecard,
        fulfilment.staff_performance,
        fulfilment.approx_distinct_buyers,
        customers.user_segment_revenue,
        customers.revenue_as_was_and_as_is,
        customers.user_cohort_retention,
        customers.user_rfm_scores,
        customers.user_identity_clusters,
        history.merchant_version_lookup,
        history.user_month_end_snapshots,
        history.staff_change_log,
        baskets.product_pair_affinity,
        baskets.frequent_product_sets,
    ],
    "Models": [
        order_models.predict_order_delay,
        order_models.predict_campaign_uptake,
        product_types.impute_product_type,
        segments.cluster_users,
        recommendations.recommend_products,
        demand.forecast_daily_demand,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.splitlines()[0]
