SELECT customer_id, count(*) AS total_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       max(updated_at) AS last_updated_at
FROM @newest_shop_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
