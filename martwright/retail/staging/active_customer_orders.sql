SELECT order_id, customer_id, full_name AS customer_name, ordered_at, ordered_at >= '2024-12-31' AS is_recent
FROM @stg_orders o JOIN @stg_customers c USING (customer_id)
WHERE ordered_at >= '2024-01-01' AND is_active
