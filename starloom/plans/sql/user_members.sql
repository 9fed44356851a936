SELECT user_id, version_no, 'real' AS member_kind, row_no, name, gender,
       {date_key birthdate} AS birth_date_key, {date_key creation_date} AS creation_date_key,
       street, city, state, country, user_type, device_address, job_title, job_level,
       credit_card_number, issuing_bank, effective_from, effective_to, is_current
FROM user_versions
UNION ALL BY NAME
SELECT DISTINCT user_id, 1 AS version_no, 'late' AS member_kind,
       DATE '1960-01-01' AS effective_from, true AS is_current
FROM clean_orders
WHERE NOT is_issue AND user_id NOT IN (SELECT user_id FROM user_versions)
UNION ALL BY NAME
SELECT 'UNKNOWN' AS user_id, 0 AS version_no, 'unknown' AS member_kind,
       DATE '1900-01-01' AS effective_from, DATE '9999-12-31' AS effective_to, false AS is_current
