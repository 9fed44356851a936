SELECT l.order_id, line_number, product_id, product_name, user_id, merchant_id, staff_id,
       unit_price, quantity, TRY_CAST(amount AS DECIMAL(14, 2)) AS line_amount, o.date_key,
       campaign_id, user_id IS NULL OR line_amount IS NULL AS is_issue
FROM paired_lines l
LEFT JOIN clean_orders o ON o.order_id = l.order_id AND NOT o.is_issue
LEFT JOIN clean_order_merchants m ON m.order_id = l.order_id AND NOT m.is_issue
LEFT JOIN clean_order_campaigns c ON c.order_id = l.order_id AND NOT c.is_issue AND availed = 1
