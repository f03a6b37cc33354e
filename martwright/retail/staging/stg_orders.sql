SELECT order_id, customer_id, product_id, quantity,
       upper(trim(status_code, ' ')) AS status_code,
       upper(trim(payment_method_code, ' ')) AS payment_method_code,
       order_total_cents, order_total_cents / 100 AS order_total,
       ordered_at, ordered_at::DATE AS order_date, shipped_at, delivered_at,
       shipped_at IS NOT NULL AS is_shipped,
       delivered_at IS NOT NULL AS is_delivered
FROM raw_orders
WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
