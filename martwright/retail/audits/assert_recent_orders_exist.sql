SELECT 'recent_orders_exist' AS rule, count(*) AS observed, count(*) > 0 AS passed
FROM @stg_orders
WHERE ordered_at BETWEEN '2024-12-31' AND '2025-01-01'
