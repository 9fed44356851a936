WITH parsed AS (
    SELECT row_no, {trimmed staff_id} AS given_id, {trimmed name} AS name,
           lower({trimmed job_level}) AS job_level, {untrimmed street} AS street,
           {untrimmed state} AS state, {untrimmed city} AS city,
           {digits contact_number} AS digits, {timestamp creation_date} AS creation_date
    FROM raw_staff
)
SELECT row_no, {staff_id given_id} AS staff_id, name, job_level, street, state, city,
       'United States' AS country, {phone digits} AS contact_number, creation_date,
       {date_key creation_date} AS staff_creation_date_key,
       given_id IS NULL OR name IS NULL OR job_level IS NULL OR creation_date IS NULL AS is_issue
FROM parsed
