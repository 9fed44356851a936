WITH buyers AS (
    SELECT user_id, CAST(DATE '2023-12-31' - {key_date max(date_key)} AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS order_count,
           {total order_amount} - {total discount_amount} AS net_amount, count(*) OVER () AS n
    FROM order_facts
    WHERE date_key <= 20231231
    GROUP BY user_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // n)::INTEGER AS monetary_score
FROM buyers
