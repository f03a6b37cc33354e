SELECT p.*, m.*,
       CASE WHEN total_revenue >= 100 THEN 'Best Seller' WHEN total_revenue >= 50 THEN 'Popular'
            WHEN total_revenue > 0 THEN 'Regular' ELSE 'New/No Sales' END AS product_performance_tier,
       CASE WHEN price_cents >= 10000 THEN 'Premium' WHEN price_cents >= 5000 THEN 'Mid-Range'
            ELSE 'Budget' END AS price_tier,
       total_orders >= 5 AS is_popular
FROM @stg_products p
JOIN LATERAL (
    SELECT count(DISTINCT order_id) AS total_orders,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
           coalesce(sum(earned_cents), 0) / 100 AS total_revenue,
           avg(earned_cents) / 100 AS avg_order_value,
           count(DISTINCT customer_id) AS unique_customers,
           min(ordered_at) AS first_sold_at,
           max(ordered_at) AS last_sold_at
    FROM @categorized_orders o
    WHERE o.product_id = p.product_id
) m ON true
