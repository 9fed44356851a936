WITH totals AS (
    SELECT l.order_id, l.user_id, user_version, merchant_id, merchant_version, staff_id,
           staff_version, l.date_key, o.estimated_arrival_days, delay_in_days,
           c.campaign_id AS offered_id, availed,
           TRY_CAST(sum(line_amount) AS DECIMAL(14, 2)) AS order_amount
    FROM line_facts l
    LEFT JOIN clean_orders o ON o.order_id = l.order_id AND NOT o.is_issue
    LEFT JOIN clean_order_delays d ON d.order_id = l.order_id AND NOT d.is_issue
    LEFT JOIN clean_order_campaigns c ON c.order_id = l.order_id AND NOT c.is_issue
    GROUP BY ALL
)
SELECT order_id, user_id, user_version, merchant_id, merchant_version, staff_id, staff_version,
       date_key, order_amount, estimated_arrival_days, delay_in_days,
       if(offered_id IS NULL, 'N/A', coalesce(c.campaign_id, 'UNKNOWN')) AS campaign_id,
       if(c.campaign_id IS NULL, 0, availed) AS availed_flag, discount_pct,
       TRY_CAST(if(availed = 1 AND discount_pct IS NOT NULL,
                   round(CAST(order_amount AS DECIMAL(24, 2)) * discount_pct * 0.01, 2), 0)
                AS DECIMAL(14, 2)) AS discount_amount
FROM totals
LEFT JOIN campaign_members c ON c.campaign_id = offered_id AND offered_id NOT IN ('UNKNOWN', 'N/A')
