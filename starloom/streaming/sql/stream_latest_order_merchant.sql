SELECT order_id, source_file, row_no, merchant_id, staff_id, is_issue, rows_seen
FROM clean_order_merchants
JOIN (SELECT order_id, count(*) AS rows_seen FROM trimmed_assignments GROUP BY ALL) USING (order_id)
