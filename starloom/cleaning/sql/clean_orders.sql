SELECT source_file, row_no, order_id, user_id, transaction_date,
       {date_key transaction_date} AS date_key, estimated_arrival_days,
       order_id IS NULL OR user_id IS NULL OR transaction_date IS NULL
           OR estimated_arrival_days IS NULL AS is_issue
FROM (
    SELECT source_file, row_no, {trimmed order_id} AS order_id, {trimmed user_id} AS user_id,
           CAST({timestamp transaction_date} AS DATE) AS transaction_date,
           {first_int estimated_arrival} AS estimated_arrival_days
    FROM raw_orders
)
