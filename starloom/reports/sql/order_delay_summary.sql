SELECT date_key // 10000 AS order_year, estimated_arrival_days, count(*) AS fact_rows,
       count(delay_in_days) AS reported_rows, count(*) FILTER (delay_in_days > 0) AS delayed_rows,
       avg(delay_in_days) AS mean_delay,
       list_sort(list(delay_in_days))[(reported_rows + 1) // 2] AS median_delay,
       list_sort(list(delay_in_days))[(9 * reported_rows + 9) // 10] AS p90_delay
FROM order_facts
GROUP BY order_year, estimated_arrival_days
