SELECT merchant_id, version_no, row_no, name, street, state, city, country, contact_number,
       effective_from, effective_to, is_current
FROM merchant_versions
UNION ALL BY NAME
SELECT 'UNKNOWN' AS merchant_id, 0 AS version_no, DATE '1900-01-01' AS effective_from,
       DATE '9999-12-31' AS effective_to, false AS is_current
