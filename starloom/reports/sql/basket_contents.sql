SELECT DISTINCT order_id, product_id FROM clean_line_products WHERE NOT is_issue
