WITH states AS (
    SELECT last_day(month_start) AS snapshot_date, user_id,
           arg_max(coalesce(user_type, 'UNKNOWN'), version_no) AS label
    FROM range(DATE '2020-12-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months(month_start)
    JOIN user_versions ON effective_from <= last_day(month_start)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(label) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS earlier FROM states
)
SELECT snapshot_date, label AS user_type, count(*) AS user_count,
       count(*) FILTER (earlier IS NULL) AS new_users,
       count(*) FILTER (earlier != label) AS switched_users
FROM compared
WHERE snapshot_date > DATE '2020-12-31'
GROUP BY snapshot_date, label
