SELECT p.*, {line_value p} AS amount,
       row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) - 1 AS line_number
FROM clean_line_prices p
WHERE NOT is_issue
