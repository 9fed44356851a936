WITH listed AS (
    SELECT product_id, product_name, product_type, price, row_no, false AS is_late
    FROM clean_products
    WHERE NOT is_issue
    QUALIFY row_number() OVER (PARTITION BY product_id, product_name ORDER BY row_no DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT DISTINCT product_id, product_name, 'UNKNOWN', 0.00, NULL, true
FROM build_line_item_source
WHERE NOT is_issue AND product_id NOT IN (SELECT product_id FROM listed)
