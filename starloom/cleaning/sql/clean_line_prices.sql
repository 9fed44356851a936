SELECT *, order_id IS NULL OR unit_price IS NULL OR quantity IS NULL AS is_issue
FROM (
    SELECT source_file, row_no, {trimmed order_id} AS order_id,
           TRY_CAST({numeral price} AS DECIMAL(12, 2)) AS unit_price,
           {first_int quantity} AS quantity
    FROM raw_line_prices
)
