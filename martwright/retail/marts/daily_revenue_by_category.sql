WITH sales AS (
    SELECT order_id, order_date, order_total_cents,
           coalesce((SELECT min(product_category) FROM @stg_products p WHERE p.product_id = o.product_id), 'Unknown')
               AS product_category
    FROM @categorized_orders o
    WHERE status_category = 'Completed' AND order_date BETWEEN '2023-01-01' AND '2024-12-31'
), spine AS (
    SELECT unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS order_date, product_category
    FROM (SELECT DISTINCT product_category FROM sales)
)
SELECT order_date, product_category, count(order_id) AS order_rows,
       coalesce(sum(order_total_cents), 0)::BIGINT AS revenue_cents
FROM spine LEFT JOIN sales USING (order_date, product_category)
GROUP BY 1, 2
