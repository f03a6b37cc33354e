WITH spend AS (
    SELECT customer_id, date_trunc('month', ordered_at) AS month, coalesce(sum(order_total_cents), 0) AS cents
    FROM @categorized_orders
    WHERE customer_id IS NOT NULL AND status_category = 'Completed'
    GROUP BY 1, 2
), customers AS (
    SELECT m.month::DATE AS revenue_month, min(s.month) = m.month AS is_new,
           sum(cents) FILTER (s.month = m.month - INTERVAL 1 MONTH) AS was, sum(cents) FILTER (s.month = m.month) AS now
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m(month) LEFT JOIN spend s ON true
    GROUP BY m.month, customer_id
)
SELECT revenue_month, coalesce(sum(was), 0)::BIGINT AS opening_cents,
       coalesce(sum(now) FILTER (is_new), 0)::BIGINT AS new_cents,
       coalesce(sum(now) FILTER (NOT is_new AND was IS NULL), 0)::BIGINT AS reactivated_cents,
       sum(greatest(now - was, 0))::BIGINT AS expansion_cents, sum(least(now - was, 0))::BIGINT AS contraction_cents,
       coalesce(sum(-was) FILTER (now IS NULL), 0)::BIGINT AS churned_cents,
       coalesce(sum(now), 0)::BIGINT AS closing_cents, count(now) AS active_customers,
       count(*) FILTER (is_new) AS new_customers, count(was) FILTER (now IS NULL) AS churned_customers
FROM customers
GROUP BY 1
