SELECT id, customer_id, email, status, total_price, updated_at, loaded_at
FROM shop_orders
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
