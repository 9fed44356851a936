SELECT source_file, row_no, {trimmed order_id} AS order_id,
       {trimmed merchant_id} AS merchant_id, {trimmed staff_id} AS staff_id
FROM raw_order_merchants
