SELECT source_file, o.row_no, order_id, user_id, transaction_date,
       CASE WHEN v.row_no IS NULL THEN 'late_member'
            WHEN effective_from <= transaction_date THEN 'in_range'
            ELSE 'before_first' END AS match_kind,
       v.row_no AS user_row_no, user_type, state AS user_state
FROM clean_orders o LEFT JOIN user_versions v USING (user_id)
WHERE NOT is_issue
QUALIFY row_number() OVER (
    PARTITION BY source_file, o.row_no
    ORDER BY if(effective_from <= transaction_date, -version_no, version_no)
) = 1
