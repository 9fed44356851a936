WITH known AS (SELECT DISTINCT order_id FROM clean_orders WHERE NOT is_issue),
     rejected AS (SELECT order_id FROM clean_orders WHERE is_issue AND order_id IS NOT NULL),
     used(feed, order_id) AS (
    SELECT 'line_products', order_id FROM clean_line_products WHERE NOT is_issue
    UNION ALL SELECT 'line_prices', order_id FROM clean_line_prices WHERE NOT is_issue
    UNION ALL SELECT 'order_delays', order_id FROM clean_order_delays WHERE NOT is_issue
    UNION ALL SELECT 'order_campaigns', order_id FROM clean_order_campaigns WHERE NOT is_issue
    UNION ALL SELECT 'order_merchants', order_id FROM clean_order_merchants WHERE NOT is_issue
    UNION ALL SELECT unnest(
        ['line_products', 'line_prices', 'order_delays', 'order_campaigns', 'order_merchants']
    ), NULL
), marked AS (
    SELECT *, order_id IN (FROM known) AS is_known, order_id IN (FROM rejected) AS is_rejected
    FROM used
)
SELECT feed, count(order_id) AS feed_rows, count(order_id) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT order_id) FILTER (NOT is_known) AS orphan_orders,
       count(DISTINCT order_id) FILTER (NOT is_known AND is_rejected) AS rejected_orders,
       (SELECT count(*) FROM known) - count(DISTINCT order_id) FILTER (is_known) AS uncovered_orders
FROM marked
GROUP BY feed
