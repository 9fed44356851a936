WITH unlisted AS (
    SELECT order_id, staff_id, {staff_id staff_id} AS padded_id
    FROM clean_order_merchants
    WHERE NOT is_issue AND staff_id NOT IN (SELECT staff_id FROM staff_versions)
)
SELECT u.*, s.staff_id IS NOT NULL AS is_recovered, s.name AS staff_name
FROM unlisted u LEFT JOIN staff_versions s ON s.staff_id = padded_id AND is_current
