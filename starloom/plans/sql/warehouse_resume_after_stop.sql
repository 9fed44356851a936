SELECT table_name, row_count, amount, if(table_name LIKE 'fact%', 2, 1) AS completed_in_run
FROM warehouse_full_refresh
