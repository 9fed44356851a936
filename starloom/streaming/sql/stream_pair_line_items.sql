SELECT order_id, product_rows, price_rows, paired_rows, paired_amount AS order_amount,
       product_rows = price_rows AS is_balanced
FROM order_pairing
