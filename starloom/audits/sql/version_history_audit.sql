WITH versions(dimension, member_id, version_no, creation_date, row_no) AS (
    SELECT 'user', user_id, version_no, creation_date, row_no FROM user_versions
    UNION ALL SELECT 'merchant', merchant_id, version_no, creation_date, row_no
        FROM merchant_versions
    UNION ALL SELECT 'staff', staff_id, version_no, creation_date, row_no FROM staff_versions
)
SELECT v.dimension, v.member_id, count(*) AS versions,
       count(*) FILTER (v.creation_date::DATE = p.creation_date::DATE) AS same_day_versions,
       count(*) FILTER (v.creation_date = p.creation_date) AS same_instant_versions,
       count(*) FILTER (v.row_no < p.row_no) AS out_of_order_versions,
       min(v.creation_date)::DATE AS first_day, max(v.creation_date)::DATE AS last_day
FROM versions v
LEFT JOIN versions p
    ON p.dimension = v.dimension AND p.member_id = v.member_id AND p.version_no = v.version_no - 1
GROUP BY v.dimension, v.member_id
HAVING same_day_versions + same_instant_versions + out_of_order_versions > 0
