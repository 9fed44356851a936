SELECT order_id, campaign_id, transaction_date,
       {date_key transaction_date} AS transaction_date_key, estimated_arrival_days, availed,
       order_id IS NULL OR campaign_id IS NULL OR transaction_date IS NULL
           OR estimated_arrival_days IS NULL OR availed IS NULL AS is_issue
FROM (
    SELECT {untrimmed order_id} AS order_id, {untrimmed campaign_id} AS campaign_id,
           CAST({timestamp transaction_date} AS DATE) AS transaction_date,
           {first_int estimated_arrival} AS estimated_arrival_days, {untrimmed availed} AS availed
    FROM raw_order_campaigns
)
