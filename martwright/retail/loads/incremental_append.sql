WITH feed AS @batched_shop_orders
SELECT id, customer_id, status, total_price, updated_at, loaded_at, batch AS run_number
FROM feed
WHERE updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM feed earlier WHERE earlier.batch < feed.batch)
