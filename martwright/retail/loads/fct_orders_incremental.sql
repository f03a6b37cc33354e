WITH arrivals AS (
    SELECT *, CASE WHEN greatest(ordered_at, shipped_at, delivered_at) < '2024-12-01' THEN 1
                   WHEN greatest(ordered_at, shipped_at, delivered_at) < '2024-12-16' THEN 2 ELSE 3 END AS arrived_in
    FROM @fct_orders
), changes AS (
    -- A row last changes when the last of the orders up to it arrives.
    SELECT *, max(arrived_in) OVER (PARTITION BY customer_id ORDER BY customer_order_number) AS changed_in FROM arrivals
)
SELECT order_id, customer_id, product_id, customer_name, customer_region, product_category, status_category,
       payment_method_name, order_total_cents, ordered_at, order_date, customer_order_number, is_first_order,
       (max(changed_in) OVER (PARTITION BY order_date))::BIGINT AS run_number
FROM changes
