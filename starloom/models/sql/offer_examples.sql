SELECT order_id, campaign_id, min(transaction_date) AS offer_date,
       bool_or(availed = 1) AS was_availed
FROM clean_order_campaigns o JOIN clean_campaigns c USING (campaign_id)
WHERE NOT o.is_issue AND NOT c.is_issue AND discount_pct IS NOT NULL
GROUP BY order_id, campaign_id
