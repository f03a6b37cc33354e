WITH dated AS (
    SELECT *, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM @stg_orders
    WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(order_total_cents), 0)::BIGINT AS revenue_cents
FROM dated JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
