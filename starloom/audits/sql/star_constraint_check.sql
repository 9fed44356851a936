-- A load gives out unique keys and resolves every member, so only dates and amounts can offend.
WITH facts AS (
    SELECT 'fact_line_item' AS table_name, date_key, line_amount AS amount FROM line_facts
    UNION ALL SELECT 'fact_orders', date_key, order_amount FROM order_facts
), rules(table_name, rule, column_names) AS (
    VALUES ('dim_campaign', 'unique', ['campaign_key', 'campaign_id']),
           ('dim_date', 'unique', ['date_key', 'full_date']),
           ('dim_merchant', 'unique', ['merchant_key', 'merchant_id,version_no']),
           ('dim_product', 'unique', ['product_key', 'product_id,product_name']),
           ('dim_staff', 'unique', ['staff_key', 'staff_id,version_no']),
           ('dim_user', 'unique', ['user_key', 'user_id,version_no']),
           ('fact_line_item', 'unique', ['fact_line_item_key']),
           ('fact_line_item', 'not_null', ['line_amount']),
           ('fact_line_item', 'reference',
            ['user_key', 'merchant_key', 'staff_key', 'product_key', 'date_key']),
           ('fact_orders', 'unique', ['fact_orders_key']),
           ('fact_orders', 'not_null', ['order_amount']),
           ('fact_orders', 'reference',
            ['user_key', 'merchant_key', 'staff_key', 'campaign_key', 'date_key'])
)
SELECT table_name, column_name, rule,
       count(date_key) FILTER (
           rule = 'not_null' AND amount IS NULL
           OR column_name = 'date_key' AND date_key NOT IN (SELECT date_key FROM calendar_days)
       ) AS violations
FROM (SELECT table_name, rule, unnest(column_names) AS column_name FROM rules)
LEFT JOIN facts USING (table_name)
GROUP BY ALL
