SELECT o.source_file, o.row_no, o.order_id, transaction_date, a.merchant_id,
       CASE WHEN v.row_no IS NULL THEN 'unknown'
            WHEN effective_from <= transaction_date THEN 'in_range'
            ELSE 'before_first' END AS match_kind,
       v.row_no AS merchant_row_no, v.name AS merchant_name, v.state AS merchant_state
FROM clean_orders o
LEFT JOIN clean_order_merchants a ON a.order_id = o.order_id AND NOT a.is_issue
LEFT JOIN merchant_versions v ON v.merchant_id = a.merchant_id
WHERE NOT o.is_issue
QUALIFY row_number() OVER (
    PARTITION BY o.source_file, o.row_no
    ORDER BY if(effective_from <= transaction_date, -version_no, version_no)
) = 1
