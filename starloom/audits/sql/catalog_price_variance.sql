WITH list AS (
    SELECT product_id, arg_max(price, row_no) AS list_price
    FROM clean_products WHERE NOT is_issue GROUP BY product_id
)
SELECT product_id, list_price, count(*) AS line_count,
       count(*) FILTER (unit_price < list_price) AS lines_below,
       count(*) FILTER (unit_price > list_price) AS lines_above,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       {total CAST(unit_price - list_price AS DECIMAL(24, 2)) * quantity} AS variance_amount
FROM pair_lines_in_file_order JOIN list USING (product_id)
WHERE status = 'paired'
GROUP BY product_id, list_price
