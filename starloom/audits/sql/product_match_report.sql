WITH sold AS (
    SELECT product_id, product_name, count(*) AS line_rows
    FROM clean_line_products WHERE NOT is_issue GROUP BY ALL
)
SELECT s.*,
       CASE WHEN p.row_no IS NULL THEN 'unlisted'
            WHEN p.product_name = s.product_name THEN 'exact'
            ELSE 'id_only' END AS match_kind,
       p.row_no AS list_row_no, p.product_name AS list_name, p.product_type
FROM sold s LEFT JOIN clean_products p ON p.product_id = s.product_id AND NOT is_issue
QUALIFY row_number() OVER (
    PARTITION BY s.product_id, s.product_name
    ORDER BY p.product_name = s.product_name DESC, p.row_no DESC
) = 1
