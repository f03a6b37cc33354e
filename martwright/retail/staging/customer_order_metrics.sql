SELECT customer_id,
       count(*) AS total_orders,
       sum(order_total_cents) / 100 AS lifetime_value,
       avg(order_total_cents) / 100 AS average_order_value,
       min(ordered_at) AS first_order_at,
       max(ordered_at) AS last_order_at,
       max(order_date) - min(order_date) AS customer_lifespan_days
FROM @stg_orders
GROUP BY customer_id
