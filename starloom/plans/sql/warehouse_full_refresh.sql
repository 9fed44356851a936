SELECT 'fact_line_item' AS table_name, count(*) AS row_count, {total line_amount} AS amount,
       CAST(0 AS BIGINT) AS dangling_rows
FROM line_facts
UNION ALL SELECT 'fact_orders', count(*), {total order_amount}, 0 FROM order_facts
UNION ALL SELECT 'dim_campaign', count(*), NULL, NULL FROM campaign_members
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM calendar_days
UNION ALL SELECT 'dim_merchant', count(*), NULL, NULL FROM merchant_members
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM product_members
UNION ALL SELECT 'dim_staff', count(*), NULL, NULL FROM staff_members
UNION ALL SELECT 'dim_user', count(*), NULL, NULL FROM user_members
