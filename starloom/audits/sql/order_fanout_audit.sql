WITH counts AS (
    SELECT order_id, count(*) AS order_rows,
           (SELECT count(*) FROM clean_order_delays d
            WHERE d.order_id = o.order_id AND NOT d.is_issue) AS delay_rows,
           (SELECT count(*) FROM clean_order_campaigns c
            WHERE c.order_id = o.order_id AND NOT c.is_issue) AS campaign_rows,
           (SELECT count(*) FROM clean_order_campaigns c
            WHERE c.order_id = o.order_id AND NOT c.is_issue AND availed = 1) AS availed_rows
    FROM clean_orders o
    WHERE NOT is_issue
    GROUP BY order_id
)
SELECT *, order_rows * greatest(1, availed_rows) AS line_copies,
       line_copies * order_rows * greatest(1, delay_rows) * greatest(1, campaign_rows)
           AS amount_factor
FROM counts
WHERE amount_factor > 1
