SELECT customer_id, email, created_at AS customer_since, m.* EXCLUDE (customer_id, customer_lifespan_days),
       CASE WHEN lifetime_value >= 1000 THEN 'VIP' WHEN lifetime_value >= 500 THEN 'Regular'
            WHEN lifetime_value >= 100 THEN 'Occasional' ELSE 'New' END AS customer_segment,
       CASE WHEN last_order_at >= DATE '2025-01-01' - 90 THEN 'Active'
            WHEN last_order_at >= DATE '2025-01-01' - 180 THEN 'At Risk' ELSE 'Churned' END AS customer_status
FROM @stg_customers c LEFT JOIN @customer_order_metrics m USING (customer_id)
