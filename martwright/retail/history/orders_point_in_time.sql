SELECT order_id, ordered_at, o.customer_id, o.product_id,
       c.customer_name, c.city AS customer_city_at_order, p.price AS product_price_at_order
FROM @stg_orders o
LEFT JOIN @snap_customers c
       ON c.customer_id = o.customer_id AND c.valid_from <= ordered_at AND ordered_at < coalesce(c.valid_to, 'infinity')
LEFT JOIN @snap_product_prices p
       ON p.product_id = o.product_id AND p.valid_from <= ordered_at AND ordered_at < coalesce(p.valid_to, 'infinity')
