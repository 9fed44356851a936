WITH segmented AS (
    SELECT f.user_id, order_id, order_amount, coalesce(user_type, 'UNKNOWN') AS t,
           coalesce(gender, 'UNKNOWN') AS g, floor((date_key - birth_date_key) / 10000) AS age,
           CASE WHEN age IS NULL OR age < 0 THEN 'UNKNOWN' WHEN age < 25 THEN 'under 25'
                WHEN age < 45 THEN '25-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS b
    FROM order_facts f JOIN user_members u ON u.user_id = f.user_id AND version_no = user_version
)
SELECT CAST(grouping(t, g, b) AS INTEGER) AS rolled_up, coalesce(t, 'ALL') AS user_type,
       coalesce(g, 'ALL') AS gender, coalesce(b, 'ALL') AS age_band,
       count(DISTINCT user_id) AS buyer_count, count(DISTINCT order_id) AS order_count,
       {total order_amount} AS gross_amount
FROM segmented
GROUP BY CUBE (t, g, b)
HAVING count(*) > 0
