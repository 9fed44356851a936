WITH lines AS (
    SELECT *, {key_date date_key} AS sold_on FROM build_line_item_source WHERE NOT is_issue
)
SELECT order_id, line_number,
       coalesce(u.user_id, 'UNKNOWN') AS user_id, coalesce(u.version_no, 0) AS user_version,
       coalesce(m.merchant_id, 'UNKNOWN') AS merchant_id,
       coalesce(m.version_no, 0) AS merchant_version,
       coalesce(s.staff_id, 'UNKNOWN') AS staff_id, coalesce(s.version_no, 0) AS staff_version,
       product_id,
       (SELECT p.product_name FROM product_members p WHERE p.product_id = l.product_id
        ORDER BY p.product_name = l.product_name DESC, p.row_no DESC LIMIT 1) AS product_name,
       date_key, unit_price, quantity, line_amount
FROM lines l
LEFT JOIN user_members u ON u.user_id = l.user_id AND u.version_no > 0
    AND (sold_on BETWEEN u.effective_from AND coalesce(u.effective_to, sold_on)
         OR u.version_no = 1 AND sold_on < u.effective_from)
LEFT JOIN merchant_members m ON m.merchant_id = l.merchant_id AND m.version_no > 0
    AND (sold_on BETWEEN m.effective_from AND coalesce(m.effective_to, sold_on)
         OR m.version_no = 1 AND sold_on < m.effective_from)
LEFT JOIN staff_members s ON s.staff_id = l.staff_id AND s.version_no > 0
    AND (sold_on BETWEEN s.effective_from AND coalesce(s.effective_to, sold_on)
         OR s.version_no = 1 AND sold_on < s.effective_from)
