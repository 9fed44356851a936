WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, cell FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_file, row_no)))
    UNION ALL SELECT 'raw_line_products', column_name, cell FROM raw_line_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_file, row_no)))
    UNION ALL SELECT 'raw_line_prices', column_name, cell FROM raw_line_prices
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_file, row_no)))
    UNION ALL SELECT 'raw_order_merchants', column_name, cell FROM raw_order_merchants
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (source_file, row_no)))
    UNION ALL SELECT 'raw_order_delays', column_name, cell FROM raw_order_delays
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'raw_order_campaigns', column_name, cell FROM raw_order_campaigns
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(tidy) AS missing_rows,
       count(*) FILTER (tidy != cell) AS padded_rows,
       CAST(max(length(cell)) FILTER (tidy IS NOT NULL) AS INTEGER) AS max_length,
       count(DISTINCT tidy) AS distinct_values
FROM (SELECT *, {trimmed cell} AS tidy FROM cells)
GROUP BY table_name, column_name
