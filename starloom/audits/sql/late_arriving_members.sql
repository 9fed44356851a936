WITH uses(dimension, member_id, order_id) AS (
    SELECT 'user', user_id, order_id FROM clean_orders WHERE NOT is_issue
    UNION ALL SELECT 'product', product_id, order_id FROM clean_line_products WHERE NOT is_issue
    UNION ALL SELECT 'merchant', merchant_id, order_id FROM clean_order_merchants WHERE NOT is_issue
    UNION ALL SELECT 'staff', staff_id, order_id FROM clean_order_merchants WHERE NOT is_issue
    UNION ALL SELECT 'campaign', campaign_id, order_id FROM clean_order_campaigns WHERE NOT is_issue
), masters(dimension, member_id, is_issue) AS (
    SELECT 'user', user_id, is_issue FROM clean_users
    UNION SELECT 'product', product_id, is_issue FROM clean_products
    UNION SELECT 'merchant', merchant_id, is_issue FROM clean_merchants
    UNION SELECT 'staff', staff_id, is_issue FROM clean_staff
    UNION SELECT 'campaign', campaign_id, is_issue FROM clean_campaigns
)
SELECT dimension, member_id, count(*) AS used_rows, count(DISTINCT order_id) AS used_orders,
       count(rejected.is_issue) > 0 AS only_in_issues
FROM uses
ANTI JOIN (FROM masters WHERE NOT is_issue) USING (dimension, member_id)
LEFT JOIN (FROM masters WHERE is_issue) rejected USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY dimension, member_id
