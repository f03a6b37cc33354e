SELECT customer_id, email, created_at AS customer_since
FROM @stg_customers
WHERE customer_id NOT IN (SELECT customer_id FROM @stg_orders WHERE customer_id IS NOT NULL)
