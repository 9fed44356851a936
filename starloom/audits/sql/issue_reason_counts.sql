WITH gaps(feed, source_file, names) AS (
    SELECT 'orders', source_file,
           [if(order_id IS NULL, 'order_id', NULL), if(user_id IS NULL, 'user_id', NULL),
            if(transaction_date IS NULL, 'transaction_date', NULL),
            if(estimated_arrival_days IS NULL, 'estimated_arrival_days', NULL)]
    FROM clean_orders
    UNION ALL SELECT 'line_products', source_file,
           [if(order_id IS NULL, 'order_id', NULL), if(product_id IS NULL, 'product_id', NULL),
            if(product_name IS NULL, 'product_name', NULL)]
    FROM clean_line_products
    UNION ALL SELECT 'line_prices', source_file,
           [if(order_id IS NULL, 'order_id', NULL), if(unit_price IS NULL, 'unit_price', NULL),
            if(quantity IS NULL, 'quantity', NULL)]
    FROM clean_line_prices
    UNION ALL SELECT 'order_merchants', source_file,
           [if(order_id IS NULL, 'order_id', NULL), if(merchant_id IS NULL, 'merchant_id', NULL),
            if(staff_id IS NULL, 'staff_id', NULL)]
    FROM clean_order_merchants
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY feed, source_file) AS file_rows FROM gaps
)
SELECT feed, source_file, column_name, count(*) AS null_rows,
       count(*) FILTER (list_count(names) = 1) AS sole_reason_rows, file_rows
FROM (SELECT *, unnest(names) AS column_name FROM sized)
WHERE column_name IS NOT NULL
GROUP BY feed, source_file, column_name, file_rows
