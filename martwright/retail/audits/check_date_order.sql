SELECT order_id, order_date, shipped_at::DATE AS ship_date FROM @stg_orders WHERE shipped_at::DATE < order_date
