WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_contents
), occurrences(order_id, product_ids) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM basket_contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN basket_contents USING (order_id)
    WHERE len(product_ids) < 4 AND product_id > coalesce(product_ids[-1], '')
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) * 1000
        >= greatest(3000, (FROM baskets))
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (FROM baskets) AS support
FROM occurrences
WHERE len(product_ids) > 0
GROUP BY product_ids
