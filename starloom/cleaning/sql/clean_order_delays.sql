SELECT *, order_id IS NULL OR delay_in_days IS NULL AS is_issue
FROM (
    SELECT {trimmed order_id} AS order_id,
           TRY_CAST(round(TRY_CAST({numeral delay_in_days} AS DECIMAL(38, 20))) AS INTEGER)
               AS delay_in_days
    FROM raw_order_delays
)
