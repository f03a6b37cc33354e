SELECT product_id, product_name, price, unit_cost, valid_from, valid_to
FROM @snap_product_prices
WHERE valid_from <= '2023-06-15' AND coalesce(valid_to, 'infinity') > '2023-06-15'
