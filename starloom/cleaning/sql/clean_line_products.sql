SELECT *, order_id IS NULL OR product_id IS NULL OR product_name IS NULL AS is_issue
FROM (
    SELECT source_file, row_no, {trimmed order_id} AS order_id,
           {trimmed product_id} AS product_id, {trimmed product_name} AS product_name
    FROM raw_line_products
)
