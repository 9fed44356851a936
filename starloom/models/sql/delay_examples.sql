SELECT order_id, min(transaction_date) AS order_date, max(delay_in_days) > 0 AS is_delayed
FROM clean_orders o JOIN clean_order_delays d USING (order_id)
WHERE NOT o.is_issue AND NOT d.is_issue
GROUP BY order_id
