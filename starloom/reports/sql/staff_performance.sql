SELECT *, order_count / avg(order_count) OVER (PARTITION BY job_level) AS orders_vs_level
FROM (
    SELECT f.staff_id, job_level, count(DISTINCT order_id) AS order_count,
           count(DISTINCT merchant_id) FILTER (merchant_version > 0) AS merchant_count,
           {total order_amount} AS gross_amount, avg(delay_in_days) AS mean_delay
    FROM order_facts f
    JOIN staff_versions s ON s.staff_id = f.staff_id AND version_no = staff_version
    GROUP BY f.staff_id, job_level
)
