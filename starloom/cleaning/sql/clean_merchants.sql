WITH parsed AS (
    SELECT row_no, {untrimmed merchant_id} AS merchant_id,
           nullif({squeeze trim(trim({trimmed name}, '"'), '''')}, '') AS name,
           {untrimmed street} AS street, {untrimmed state} AS state, {untrimmed city} AS city,
           {digits contact_number} AS digits, {timestamp creation_date} AS creation_date
    FROM raw_merchants
)
SELECT row_no, merchant_id, name, street, state, city, 'United States' AS country,
       {phone digits} AS contact_number, creation_date,
       {date_key creation_date} AS merchant_creation_date_key,
       merchant_id IS NULL OR name IS NULL OR creation_date IS NULL AS is_issue
FROM parsed
