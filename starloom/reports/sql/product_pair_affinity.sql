WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS a_baskets, b.baskets AS b_baskets, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
