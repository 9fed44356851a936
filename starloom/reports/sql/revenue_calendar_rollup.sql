SELECT ['total', 'year', 'quarter', 'month'][4 - bit_count(grouping(year, quarter, month))]
           AS period_level,
       coalesce(printf('%d-%02d', year, month), year || '-Q' || quarter, year::VARCHAR, 'all')
           AS period_label,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, {total line_amount} AS revenue,
       {total if(is_weekend, line_amount, NULL)} AS weekend_revenue
FROM line_facts JOIN calendar_days USING (date_key)
GROUP BY ROLLUP (year, quarter, month)
