SELECT merchant_id, CAST(coalesce(y, 0) AS INTEGER) AS order_year, count(*) AS order_rows,
       count(DISTINCT user_id) AS buyers
FROM (SELECT *, year(transaction_date) AS y FROM clean_orders) o
JOIN clean_order_merchants m USING (order_id)
WHERE NOT o.is_issue AND NOT m.is_issue
GROUP BY merchant_id, ROLLUP (y)
