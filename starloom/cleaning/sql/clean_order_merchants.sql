SELECT *, order_id IS NULL OR merchant_id IS NULL OR staff_id IS NULL AS is_issue
FROM trimmed_assignments
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, row_no DESC) = 1
