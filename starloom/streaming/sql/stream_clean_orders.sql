SELECT DISTINCT order_id, user_id, transaction_date, estimated_arrival_days, date_key
FROM clean_orders
WHERE NOT is_issue
