WITH by_lines AS (
    SELECT date_key // 100 AS month_key, order_id, {total line_amount} AS of_lines
    FROM line_facts GROUP BY ALL
), by_orders AS (
    SELECT date_key // 100 AS month_key, order_id, {total order_amount} AS of_order
    FROM order_facts GROUP BY ALL
)
SELECT month_key, {total of_lines} AS line_total, {total of_order} AS order_total,
       order_total - line_total AS difference, count(*) AS order_count,
       count(*) FILTER (coalesce(of_lines, 0) != coalesce(of_order, 0)) AS orders_off
FROM by_lines FULL JOIN by_orders USING (month_key, order_id)
GROUP BY month_key
