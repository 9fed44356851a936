WITH attributes AS (
    FROM staff_versions
    UNPIVOT INCLUDE NULLS (
        content FOR attribute_name IN (name, job_level, street, state, city, contact_number)
    )
)
SELECT n.row_no, attribute_name, staff_id, n.creation_date AS changed_at,
       o.content AS old_value, n.content AS new_value
FROM attributes n JOIN attributes o USING (staff_id, attribute_name)
WHERE o.version_no = n.version_no - 1 AND o.content IS DISTINCT FROM n.content
