WITH keys(key_column, key_value) AS (
    SELECT 'product_id', {trimmed product_id} FROM raw_line_products
    UNION ALL SELECT 'user_id', {trimmed user_id} FROM raw_orders
    UNION ALL SELECT 'merchant_id', {trimmed merchant_id} FROM raw_order_merchants
    UNION ALL SELECT 'staff_id', {trimmed staff_id} FROM raw_order_merchants
)
SELECT key_column, key_value, count(*) AS key_rows,
       CAST(sum(count(*)) OVER (PARTITION BY key_column) AS BIGINT) AS total_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
