WITH products AS (
    SELECT date_key // 10000 AS sales_year, product_type, product_id,
           {total line_amount} AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM line_facts JOIN product_members USING (product_id, product_name)
    GROUP BY ALL
)
SELECT sales_year, product_type,
       CAST(row_number() OVER (peers ORDER BY revenue DESC, product_id) AS INTEGER) AS place,
       product_id, revenue, units,
       revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0)::DOUBLE AS type_share
FROM products
WINDOW peers AS (PARTITION BY sales_year, product_type)
QUALIFY place <= 5
