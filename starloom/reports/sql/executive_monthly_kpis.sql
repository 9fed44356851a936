WITH months AS (
    SELECT date_key // 100 AS month_key, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_id) AS buyer_count, {total order_amount} AS gross_amount,
           {total discount_amount} AS discount_amount,
           {total order_amount} - {total discount_amount} AS net_amount,
           month_key // 100 * 12 + month_key % 100 AS n
    FROM order_facts
    GROUP BY month_key
)
SELECT m.* EXCLUDE (n), m.net_amount::DOUBLE / m.order_count AS mean_order_value,
       m.net_amount::DOUBLE / nullif(p.net_amount, 0)::DOUBLE - 1 AS month_growth,
       m.net_amount::DOUBLE / nullif(y.net_amount, 0)::DOUBLE - 1 AS year_growth
FROM months m
LEFT JOIN months p ON p.n = m.n - 1
LEFT JOIN months y ON y.n = m.n - 12
