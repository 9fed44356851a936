WITH users AS (FROM clean_users WHERE NOT is_issue),
     headers AS (FROM clean_orders WHERE NOT is_issue),
     products AS (FROM clean_products WHERE NOT is_issue),
     campaigns AS (FROM clean_campaigns WHERE NOT is_issue),
     staff AS (FROM clean_staff WHERE NOT is_issue),
     merchants AS (FROM clean_merchants WHERE NOT is_issue),
     lengths(table_name, column_name, violations) AS (
    SELECT 'user_data_all', 'user_id', count(*) FROM users WHERE length(user_id) > 30
    UNION ALL SELECT 'user_data_all', 'name', count(*) FROM users WHERE length(name) > 200
    UNION ALL SELECT 'user_data_all', 'street', count(*) FROM users WHERE length(street) > 200
    UNION ALL SELECT 'orders_clean', 'order_id', count(*) FROM headers WHERE length(order_id) > 100
    UNION ALL SELECT 'orders_clean', 'user_id', count(*) FROM headers WHERE length(user_id) > 30
    UNION ALL SELECT 'product_list', 'product_id', count(*) FROM products
        WHERE length(product_id) > 30
    UNION ALL SELECT 'product_list', 'product_name', count(*) FROM products
        WHERE length(product_name) > 255
    UNION ALL SELECT 'campaign_data', 'campaign_id', count(*) FROM campaigns
        WHERE length(campaign_id) > 30
    UNION ALL SELECT 'campaign_data', 'campaign_name', count(*) FROM campaigns
        WHERE length(campaign_name) > 255
    UNION ALL SELECT 'staff_data', 'staff_id', count(*) FROM staff WHERE length(staff_id) > 30
    UNION ALL SELECT 'staff_data', 'name', count(*) FROM staff WHERE length(name) > 255
    UNION ALL SELECT 'staff_data', 'street', count(*) FROM staff WHERE length(street) > 255
    UNION ALL SELECT 'merchant_data', 'merchant_id', count(*) FROM merchants
        WHERE length(merchant_id) > 30
    UNION ALL SELECT 'merchant_data', 'name', count(*) FROM merchants WHERE length(name) > 255
    UNION ALL SELECT 'merchant_data', 'street', count(*) FROM merchants WHERE length(street) > 255
    UNION ALL SELECT 'fact_line_item_src', 'product_name', count(*) FROM build_line_item_source
        WHERE NOT is_issue AND length(product_name) > 255
), repeats(table_name, column_name, violations) AS (
    SELECT 'product_list', 'product_id,product_name',
        count(*) - count(DISTINCT (product_id, product_name)) FROM products
    UNION ALL SELECT 'campaign_data', 'campaign_id', count(*) - count(DISTINCT campaign_id)
        FROM campaigns
    UNION ALL SELECT 'orders_clean', 'order_id', count(*) - count(DISTINCT order_id) FROM headers
    UNION ALL SELECT 'order_delays_clean', 'order_id', count(*) - count(DISTINCT order_id)
        FROM clean_order_delays WHERE NOT is_issue
    UNION ALL SELECT 'transactional_campaign_clean', 'order_id', count(*) - count(DISTINCT order_id)
        FROM clean_order_campaigns WHERE NOT is_issue
    UNION ALL SELECT 'order_with_merchant_clean', 'order_id', count(*) - count(DISTINCT order_id)
        FROM clean_order_merchants WHERE NOT is_issue
)
SELECT table_name, column_name, 'length' AS rule, violations FROM lengths
UNION ALL SELECT table_name, column_name, 'unique', violations FROM repeats
