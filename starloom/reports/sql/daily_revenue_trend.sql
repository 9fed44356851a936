WITH sales AS (
    SELECT product_type, {key_date date_key} AS sales_date, line_amount
    FROM line_facts JOIN product_members USING (product_id, product_name)
    WHERE date_key BETWEEN 20210101 AND 20231231
), grid AS (
    SELECT product_type,
           unnest(range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS sales_date
    FROM (SELECT DISTINCT product_type FROM sales)
), days AS (
    SELECT product_type, sales_date, {total line_amount} AS revenue
    FROM grid LEFT JOIN sales USING (product_type, sales_date)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
       sum(revenue) OVER (PARTITION BY product_type, year(sales_date) ORDER BY sales_date)
           AS revenue_ytd
FROM days
WINDOW series AS (PARTITION BY product_type ORDER BY sales_date)
