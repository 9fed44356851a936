WITH files AS (
    SELECT source_file, row_no, {trimmed user_id} AS user_id, {trimmed name} AS name
    FROM raw_user_files
), mains AS (
    SELECT unnest(['user_job.csv', 'user_credit_card.csv']) AS side_file, *
    FROM files WHERE source_file = 'user_data.csv'
), sides AS (
    SELECT source_file AS side_file, *
    FROM files WHERE source_file IN ('user_job.csv', 'user_credit_card.csv')
)
SELECT side_file, row_no,
       CASE WHEN s.source_file IS NULL THEN 'no_side_row'
            WHEN m.source_file IS NULL THEN 'no_main_row'
            WHEN m.user_id != s.user_id THEN 'other_user'
            WHEN m.name != s.name THEN 'other_name' END AS problem,
       m.user_id AS main_user_id, s.user_id AS side_user_id
FROM mains m FULL JOIN sides s USING (side_file, row_no)
WHERE problem IS NOT NULL
