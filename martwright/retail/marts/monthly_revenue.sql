SELECT date_trunc('month', ordered_at)::DATE AS order_month,
       sum(order_total_cents) / 100 AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM @stg_orders
GROUP BY 1
