WITH lines AS (
    SELECT line_amount, coalesce(w.state, 'UNKNOWN') AS was, coalesce(n.state, 'UNKNOWN') AS now
    FROM line_facts l
    JOIN user_members w ON w.user_id = l.user_id AND w.version_no = user_version
    LEFT JOIN user_members n ON n.user_id = l.user_id AND n.is_current
)
SELECT user_state, {total if(was = user_state, line_amount, NULL)} AS revenue_as_was,
       {total if(now = user_state, line_amount, NULL)} AS revenue_as_is,
       {total if(now != user_state, line_amount, NULL)} AS moved_out,
       {total if(was != user_state, line_amount, NULL)} AS moved_in
FROM (SELECT *, unnest(list_distinct([was, now])) AS user_state FROM lines)
GROUP BY user_state
