SELECT campaign_id, campaign_name, c.discount_pct, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (availed_flag = 1) AS availed_orders,
       availed_orders / nullif(order_count, 0) AS uptake, {total order_amount} AS gross_amount,
       {total if(availed_flag = 1, order_amount, NULL)} AS availed_amount,
       {total discount_amount} AS discount_amount
FROM campaign_members c LEFT JOIN order_facts USING (campaign_id)
GROUP BY campaign_id, campaign_name, c.discount_pct
