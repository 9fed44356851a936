WITH types AS (
    SELECT product_id, arg_max(product_type, row_no) AS product_type
    FROM clean_products WHERE NOT is_issue GROUP BY product_id
)
SELECT product_type, transaction_date AS day, count(DISTINCT order_id) AS orders
FROM clean_orders o JOIN clean_line_products l USING (order_id) JOIN types USING (product_id)
WHERE NOT o.is_issue AND NOT l.is_issue
GROUP BY product_type, day
