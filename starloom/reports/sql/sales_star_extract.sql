SELECT order_id, line_number, date_key, day_name, quarter_name, is_weekend, product_name,
       product_type, user_type, u.state AS user_state, m.name AS merchant_name,
       s.job_level AS staff_level, quantity, line_amount
FROM line_facts l
LEFT JOIN calendar_days USING (date_key)
JOIN product_members USING (product_id, product_name)
JOIN user_members u ON u.user_id = l.user_id AND u.version_no = user_version
JOIN merchant_members m ON m.merchant_id = l.merchant_id AND m.version_no = merchant_version
JOIN staff_members s ON s.staff_id = l.staff_id AND s.version_no = staff_version
