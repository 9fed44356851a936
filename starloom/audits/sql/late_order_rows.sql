WITH delivered AS (
    SELECT transaction_date, TRY_CAST(source_file[12:15] AS INTEGER) AS y,
           TRY_CAST(source_file[17:18] AS INTEGER) AS m
    FROM clean_orders
    WHERE NOT is_issue AND regexp_matches(source_file, '^order_data_[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT y * 100 + m AS delivery_month,
       CAST((y - year(transaction_date)) * 12 + m - month(transaction_date) AS INTEGER)
           AS months_late,
       count(*) AS order_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery_month) AS row_share
FROM delivered
GROUP BY delivery_month, months_late
