SELECT user_id, version_no, member_kind, row_no, effective_from, effective_to, is_current,
       'inserted' AS merge_action
FROM user_members
