SELECT order_id, customer_id, ordered_at, order_total_cents,
       (sum(order_total_cents) OVER (PARTITION BY customer_id))::BIGINT AS customer_total_cents,
       (sum(order_total_cents) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id))::BIGINT
           AS running_total_cents
FROM @stg_orders
