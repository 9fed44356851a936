SELECT user_id, product_id, min(transaction_date) AS bought_on
FROM clean_orders o JOIN clean_line_products l USING (order_id)
WHERE NOT o.is_issue AND NOT l.is_issue
GROUP BY user_id, product_id
