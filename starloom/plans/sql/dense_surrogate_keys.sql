SELECT source_file, row_no, order_id, transaction_date,
       row_number() OVER (ORDER BY transaction_date, order_id, source_file, row_no) AS order_key
FROM clean_orders
WHERE NOT is_issue
