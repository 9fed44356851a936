WITH counts(feed, input_rows, kept_rows, issue_rows) AS (
    SELECT 'products', (SELECT count(*) FROM raw_products), count(*), count(*) FILTER (is_issue)
    FROM clean_products
    UNION ALL SELECT 'users',
        (SELECT count(*) FROM raw_user_files WHERE source_file = 'user_data.csv'),
        count(*), count(*) FILTER (is_issue) FROM clean_users
    UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders),
        count(*), count(*) FILTER (is_issue) FROM clean_orders
    UNION ALL SELECT 'line_products', (SELECT count(*) FROM raw_line_products),
        count(*), count(*) FILTER (is_issue) FROM clean_line_products
    UNION ALL SELECT 'line_prices', (SELECT count(*) FROM raw_line_prices),
        count(*), count(*) FILTER (is_issue) FROM clean_line_prices
    UNION ALL SELECT 'order_delays', (SELECT count(*) FROM raw_order_delays),
        count(*), count(*) FILTER (is_issue) FROM clean_order_delays
    UNION ALL SELECT 'order_campaigns', (SELECT count(*) FROM raw_order_campaigns),
        count(*), count(*) FILTER (is_issue) FROM clean_order_campaigns
    UNION ALL SELECT 'campaigns', (SELECT count(*) FROM raw_campaign_lines),
        count(*), count(*) FILTER (is_issue) FROM clean_campaigns
    UNION ALL SELECT 'order_merchants', (SELECT count(*) FROM raw_order_merchants),
        count(*), count(*) FILTER (is_issue) FROM clean_order_merchants
    UNION ALL SELECT 'merchants', (SELECT count(*) FROM raw_merchants),
        count(*), count(*) FILTER (is_issue) FROM clean_merchants
    UNION ALL SELECT 'staff', (SELECT count(*) FROM raw_staff),
        count(*), count(*) FILTER (is_issue) FROM clean_staff
)
SELECT feed, input_rows, kept_rows - issue_rows AS clean_rows, issue_rows,
       input_rows - kept_rows AS dropped_rows, issue_rows / nullif(input_rows, 0) AS issue_share
FROM counts
