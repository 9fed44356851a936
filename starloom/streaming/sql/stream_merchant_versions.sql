SELECT row_no, merchant_id, name, version_no, effective_from, effective_to, is_current
FROM merchant_versions
