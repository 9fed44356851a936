WITH sliced AS (
    SELECT f.*, unnest([
        ('executive', 'total', 'all'),
        ('executive', 'month', (date_key // 100)::VARCHAR),
        ('campaigns', 'campaign', campaign_id),
        ('orders', 'promised_days', estimated_arrival_days::VARCHAR),
        ('orders', 'delivery', ['on time', 'delayed'][1 + (delay_in_days > 0)::INTEGER]),
        ('merchants_and_staff', 'merchant_state', m.state),
        ('merchants_and_staff', 'job_level', s.job_level),
        ('users', 'user_type', user_type),
        ('users', 'user_state', u.state)
    ]) AS part
    FROM order_facts f
    JOIN user_members u ON u.user_id = f.user_id AND u.version_no = user_version
    JOIN merchant_members m ON m.merchant_id = f.merchant_id AND m.version_no = merchant_version
    JOIN staff_members s ON s.staff_id = f.staff_id AND s.version_no = staff_version
)
SELECT part[1] AS tab, part[2] AS breakdown, coalesce(part[3], 'UNKNOWN') AS slice,
       count(DISTINCT order_id) AS order_count, {total order_amount} AS gross_amount,
       {total discount_amount} AS discount_amount,
       {total order_amount} - {total discount_amount} AS net_amount,
       count(*) FILTER (availed_flag = 1) / count(*) AS availed_share,
       count(*) FILTER (delay_in_days > 0) / nullif(count(delay_in_days), 0) AS delayed_share,
       net_amount::DOUBLE / order_count AS mean_order_value
FROM sliced
GROUP BY tab, breakdown, slice
