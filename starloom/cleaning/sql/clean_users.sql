WITH merged AS (
    SELECT u.row_no, {untrimmed u.user_id} AS user_id, {untrimmed u.name} AS name,
           {timestamp u.creation_date} AS creation_date, {timestamp u.birthdate} AS birthdate,
           {untrimmed u.gender} AS gender, {untrimmed u.street} AS street,
           {untrimmed u.city} AS city, {untrimmed u.state} AS state, 'United States' AS country,
           {untrimmed u.device_address} AS device_address, {untrimmed u.user_type} AS user_type,
           {untrimmed j.job_title} AS job_title,
           coalesce({untrimmed j.job_level}, if(lower(j.job_title) = 'student', 'Student', NULL))
               AS job_level,
           {untrimmed c.credit_card_number} AS credit_card_number,
           {untrimmed c.issuing_bank} AS issuing_bank,
           j.row_no IS NULL OR c.row_no IS NULL
               OR {trimmed j.name} IS NOT NULL AND {trimmed j.name} IS DISTINCT FROM {trimmed u.name}
               OR {trimmed c.name} IS NOT NULL AND {trimmed c.name} IS DISTINCT FROM {trimmed u.name}
               AS name_mismatch
    FROM raw_user_files u
    LEFT JOIN raw_user_files j ON j.row_no = u.row_no AND j.source_file = 'user_job.csv'
    LEFT JOIN raw_user_files c ON c.row_no = u.row_no AND c.source_file = 'user_credit_card.csv'
    WHERE u.source_file = 'user_data.csv'
)
SELECT *, name_mismatch OR user_id IS NULL OR name IS NULL OR creation_date IS NULL AS is_issue
FROM merged
