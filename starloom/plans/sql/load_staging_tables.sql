SELECT 'user_data_all' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS distinct_ids
FROM clean_users WHERE NOT is_issue
UNION ALL SELECT 'product_list', count(*), count(DISTINCT product_id)
FROM clean_products WHERE NOT is_issue
UNION ALL SELECT 'campaign_data', count(*), count(DISTINCT campaign_id)
FROM clean_campaigns WHERE NOT is_issue
UNION ALL SELECT 'staff_data', count(*), count(DISTINCT staff_id)
FROM clean_staff WHERE NOT is_issue
UNION ALL SELECT 'merchant_data', count(*), count(DISTINCT merchant_id)
FROM clean_merchants WHERE NOT is_issue
UNION ALL SELECT 'orders_clean', count(*), count(DISTINCT order_id)
FROM clean_orders WHERE NOT is_issue
UNION ALL SELECT 'order_delays_clean', count(*), count(DISTINCT order_id)
FROM clean_order_delays WHERE NOT is_issue
UNION ALL SELECT 'transactional_campaign_clean', count(*), count(DISTINCT order_id)
FROM clean_order_campaigns WHERE NOT is_issue
UNION ALL SELECT 'order_with_merchant_clean', count(*), count(DISTINCT order_id)
FROM clean_order_merchants WHERE NOT is_issue
UNION ALL SELECT 'fact_line_item_src', count(*), count(DISTINCT order_id)
FROM build_line_item_source WHERE NOT is_issue
