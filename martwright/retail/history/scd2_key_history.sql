SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS version_number,
       price, valid_from, valid_to
FROM @snap_product_prices
WHERE product_id IN (SELECT product_id FROM raw_products WHERE NOT is_available)
