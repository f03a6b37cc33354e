SELECT o.order_id, o.ordered_at, o.order_total,
       c.customer_id, c.full_name AS customer_name, c.email AS customer_email, c.created_at AS customer_created_at,
       p.payment_id, p.payment_method, p.paid_at, p.payment_status,
       date_diff('hour', o.ordered_at, p.paid_at) AS hours_to_payment,
       (o.ordered_at = c.created_at) IS TRUE AS is_first_order
FROM @stg_orders o
LEFT JOIN @stg_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT * FROM raw_payments) p ON p.order_id = o.order_id
