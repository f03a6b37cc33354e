SELECT c.* EXCLUDE (is_active, created_at),
       n.country_name, n.region AS country_region, n.currency_code AS country_currency,
       c.is_active, c.created_at AS customer_since, m.*,
       last_order_at::DATE - first_order_at::DATE AS customer_lifespan_days,
       CASE WHEN lifetime_value >= 500 THEN 'VIP' WHEN lifetime_value >= 200 THEN 'Regular'
            WHEN lifetime_value >= 50 THEN 'Occasional' WHEN lifetime_value > 0 THEN 'New'
            ELSE 'Prospect' END AS customer_segment,
       CASE WHEN total_orders = 0 THEN 'Never Ordered'
            WHEN last_order_at >= DATE '2025-01-01' - 30 THEN 'Active'
            WHEN last_order_at >= DATE '2025-01-01' - 90 THEN 'At Risk'
            WHEN last_order_at >= DATE '2025-01-01' - 180 THEN 'Dormant' ELSE 'Churned' END AS engagement_status,
       lifetime_value >= 500 AS is_high_value,
       (c.created_at::DATE = first_order_at::DATE) IS TRUE AS is_first_order_same_day
FROM @stg_customers c
LEFT JOIN country_codes n USING (country_code)
JOIN LATERAL (
    SELECT count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (status_category = 'Completed') AS completed_orders,
           count(DISTINCT order_id) FILTER (status_category = 'Cancelled') AS cancelled_orders,
           coalesce(sum(earned_cents), 0) / 100 AS lifetime_value,
           avg(earned_cents) / 100 AS average_order_value,
           min(ordered_at) AS first_order_at,
           max(ordered_at) AS last_order_at
    FROM @categorized_orders o
    WHERE o.customer_id = c.customer_id
) m ON true
