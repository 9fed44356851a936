WITH deliveries AS (
    SELECT * FROM trimmed_assignments WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, source_file ORDER BY row_no DESC) = 1
), compared AS (
    SELECT *, row_number() OVER arrival > 1
              AND (merchant_id IS DISTINCT FROM lag(merchant_id) OVER arrival
                   OR staff_id IS DISTINCT FROM lag(staff_id) OVER arrival) AS is_revision
    FROM deliveries
    WINDOW arrival AS (PARTITION BY order_id ORDER BY source_file)
), histories AS (
    SELECT order_id, min(source_file) AS first_file, max(source_file) AS last_file,
           count(*) FILTER (is_revision) AS revisions
    FROM compared GROUP BY order_id
)
SELECT order_id, merchant_id, staff_id, first_file, last_file, revisions
FROM clean_order_merchants JOIN histories USING (order_id)
WHERE NOT is_issue
