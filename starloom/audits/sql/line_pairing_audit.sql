SELECT * EXCLUDE (paired_amount) FROM order_pairing WHERE product_rows != price_rows
