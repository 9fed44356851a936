WITH products AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) - 1 AS n
    FROM clean_line_products WHERE order_id IS NOT NULL
), prices AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) - 1 AS n
    FROM clean_line_prices WHERE order_id IS NOT NULL
)
SELECT order_id, CAST(n AS INTEGER) AS line_number, product_id, product_name, unit_price, quantity,
       CASE WHEN prices.row_no IS NULL THEN 'no_price'
            WHEN products.row_no IS NULL THEN 'no_product'
            WHEN products.is_issue OR prices.is_issue THEN 'issue'
            ELSE 'paired' END AS status
FROM products FULL JOIN prices USING (order_id, n)
