SELECT * FROM raw_orders WHERE ordered_at IS NULL OR ordered_at >= '2024-10-03'
