SELECT order_id, CAST(line_number AS INTEGER) AS line_number, product_id, product_name,
       unit_price, quantity, amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY product_id, product_name, source_file, row_no
    ) - 1 AS line_number
    FROM clean_line_products
    WHERE NOT is_issue
)
JOIN numbered_prices USING (order_id, line_number)
