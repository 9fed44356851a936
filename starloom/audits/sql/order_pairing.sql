WITH counts AS (
    SELECT order_id, count(product_id) AS product_rows, count(unit_price) AS price_rows
    FROM (FROM clean_line_products UNION ALL BY NAME FROM clean_line_prices)
    WHERE NOT is_issue
    GROUP BY order_id
)
SELECT order_id, product_rows, price_rows, least(product_rows, price_rows) AS paired_rows,
       {total if(line_number < product_rows, amount, NULL)} AS paired_amount,
       {total if(line_number >= product_rows, amount, NULL)} AS lost_amount
FROM counts LEFT JOIN numbered_prices USING (order_id)
GROUP BY order_id, product_rows, price_rows
