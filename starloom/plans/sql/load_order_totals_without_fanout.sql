WITH headers AS (
    SELECT order_id, user_id, date_key FROM clean_orders WHERE NOT is_issue
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, row_no DESC) = 1
), amounts AS (
    SELECT order_id, count(*) AS line_count, {total amount} AS order_amount
    FROM paired_lines GROUP BY order_id
), delays AS (
    SELECT order_id, max(delay_in_days) AS delay_in_days
    FROM clean_order_delays WHERE NOT is_issue GROUP BY order_id
), offers AS (
    SELECT order_id, campaign_id, discount_pct
    FROM clean_order_campaigns o JOIN clean_campaigns c USING (campaign_id)
    WHERE NOT o.is_issue AND NOT c.is_issue AND availed = 1 AND discount_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY discount_pct DESC, campaign_id) = 1
)
SELECT *, CAST(coalesce(round(order_amount * discount_pct * 0.01, 2), 0) AS DECIMAL(38, 2))
              AS discount_amount
FROM headers
JOIN amounts USING (order_id)
LEFT JOIN delays USING (order_id)
LEFT JOIN offers USING (order_id)
