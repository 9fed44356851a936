WITH compared AS (
    SELECT order_id, o.transaction_date AS our_date, c.transaction_date AS their_date,
           o.estimated_arrival_days AS our_days, c.estimated_arrival_days AS their_days
    FROM clean_orders o JOIN clean_order_campaigns c USING (order_id)
    WHERE NOT o.is_issue AND NOT c.is_issue
)
SELECT order_id, 'transaction_date' AS field_name, our_date::VARCHAR AS operations_value,
       their_date::VARCHAR AS marketing_value, their_date - our_date AS gap_days
FROM compared WHERE our_date != their_date
UNION
SELECT order_id, 'estimated_arrival_days', our_days::VARCHAR, their_days::VARCHAR,
       their_days - our_days
FROM compared WHERE our_days != their_days
