WITH visits AS (
    SELECT user_id, transaction_date, min(transaction_date) OVER (PARTITION BY user_id) AS first_day
    FROM clean_orders WHERE NOT is_issue
), activity AS (
    SELECT {date_key first_day} // 100 AS cohort_month,
           CAST(date_diff('month', first_day, transaction_date) AS INTEGER) AS months_since,
           count(DISTINCT user_id) AS active_users
    FROM visits GROUP BY ALL
)
SELECT a.*, c.active_users AS cohort_users, a.active_users / c.active_users AS retention
FROM activity a JOIN activity c ON c.cohort_month = a.cohort_month AND c.months_since = 0
