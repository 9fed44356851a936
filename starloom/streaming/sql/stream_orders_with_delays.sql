SELECT order_id, user_id, transaction_date, estimated_arrival_days, delay_in_days,
       estimated_arrival_days::BIGINT + delay_in_days AS total_days, delay_in_days > 0 AS is_delayed
FROM clean_orders o JOIN clean_order_delays d USING (order_id)
WHERE NOT o.is_issue AND NOT d.is_issue
