SELECT transaction_date, count(*) AS order_rows, count(DISTINCT user_id) AS buyer_count,
       avg(estimated_arrival_days) AS mean_estimated_days,
       max(estimated_arrival_days) AS max_estimated_days
FROM clean_orders
WHERE NOT is_issue
GROUP BY transaction_date
