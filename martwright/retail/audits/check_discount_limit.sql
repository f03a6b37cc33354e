SELECT id AS order_id, discount_amount, subtotal_price AS order_subtotal,
       discount_amount::DOUBLE / subtotal_price::DOUBLE * 100 AS discount_pct
FROM @current_shop_orders
WHERE subtotal_price > 0 AND discount_amount * 2 > subtotal_price
