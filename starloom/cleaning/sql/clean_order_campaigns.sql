WITH parsed AS (
    SELECT {trimmed order_id} AS order_id, {trimmed campaign_id} AS campaign_id,
           CAST({timestamp transaction_date} AS DATE) AS transaction_date,
           {first_int estimated_arrival} AS estimated_arrival_days,
           TRY_CAST({numeral availed} AS DECIMAL(38, 20)) AS flag
    FROM raw_order_campaigns
)
SELECT order_id, campaign_id, transaction_date, {date_key transaction_date} AS date_key,
       estimated_arrival_days,
       CASE WHEN flag = floor(flag) THEN TRY_CAST(flag AS INTEGER) END AS availed,
       order_id IS NULL OR transaction_date IS NULL OR availed IS NULL AS is_issue
FROM parsed
