WITH parsed AS (
    SELECT row_no, {untrimmed product_id} AS product_id, {untrimmed product_name} AS product_name,
           {untrimmed product_type} AS given_type,
           TRY_CAST({numeral price} AS DECIMAL(10, 2)) AS price
    FROM raw_products
)
SELECT row_no, product_id, product_name,
       CASE WHEN given_type = 'toolss' THEN 'tools'
            WHEN given_type = 'cosmetic' THEN 'cosmetics'
            WHEN given_type IS NULL AND regexp_matches(product_name, '(?i)bottle of paint')
                THEN 'stationary and school supplies'
            ELSE given_type END AS product_type,
       price,
       product_id IS NULL OR product_name IS NULL OR product_type IS NULL OR price IS NULL
           AS is_issue
FROM parsed
