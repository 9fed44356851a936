WITH RECURSIVE links AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM user_versions a JOIN user_versions b USING (credit_card_number)
    UNION
    SELECT a.user_id, b.user_id FROM user_versions a JOIN user_versions b USING (device_address)
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM user_versions
    UNION
    SELECT user_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
