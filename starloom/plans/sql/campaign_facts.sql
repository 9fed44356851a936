SELECT campaign_id, date_key, count(DISTINCT order_id) AS offered_orders,
       count(DISTINCT order_id) FILTER (availed_flag = 1) AS availed_orders,
       {total order_amount} AS gross_amount,
       {total if(availed_flag = 1, order_amount, NULL)} AS availed_amount,
       {total discount_amount} AS discount_amount
FROM order_facts
WHERE campaign_id != 'N/A'
GROUP BY campaign_id, date_key
