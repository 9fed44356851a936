WITH merchants AS (
    SELECT merchant_id, name AS merchant_name, count(DISTINCT order_id) AS order_count,
           count(DISTINCT user_id) AS buyer_count,
           {total order_amount} - {total discount_amount} AS net_amount,
           avg(CAST(delay_in_days > 0 AS INTEGER)) AS delayed_share
    FROM order_facts JOIN merchant_versions USING (merchant_id)
    WHERE merchant_version > 0 AND is_current
    GROUP BY merchant_id, name
)
SELECT * EXCLUDE (delayed_share), rank() OVER (ORDER BY net_amount DESC) AS revenue_rank,
       net_amount::DOUBLE / nullif(sum(net_amount) OVER (), 0)::DOUBLE AS revenue_share,
       delayed_share
FROM merchants
