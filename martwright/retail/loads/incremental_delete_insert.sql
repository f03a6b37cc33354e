SELECT id, customer_id, status, total_price, updated_at, loaded_at, batch AS batch_number
FROM @batched_shop_orders
QUALIFY id IS NULL OR batch = max(batch) OVER (PARTITION BY id)
