SELECT * EXCLUDE (is_issue), CAST(row_number() OVER history AS INTEGER) AS version_no,
       CAST(creation_date AS DATE) AS effective_from,
       CAST(lead(creation_date) OVER history AS DATE) - 1 AS effective_to,
       lead(creation_date) OVER history IS NULL AS is_current
FROM clean_merchants
WHERE NOT is_issue
WINDOW history AS (PARTITION BY merchant_id ORDER BY creation_date, row_no)
