WITH standings AS (
    SELECT customer_id, day::DATE AS valid_from, coalesce(sum(earned_cents), 0)::BIGINT AS cents,
           max(ordered_at) AS last_order_at
    FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) days(day)
    JOIN @categorized_orders ON ordered_at < day
    WHERE customer_id IN (SELECT customer_id FROM raw_customers)
    GROUP BY 1, 2
), states AS (
    SELECT customer_id,
           CASE WHEN cents >= 50000 THEN 'VIP' WHEN cents >= 20000 THEN 'Regular' WHEN cents >= 5000 THEN 'Occasional'
                WHEN cents > 0 THEN 'New' ELSE 'Prospect' END AS customer_segment,
           CASE WHEN last_order_at >= valid_from - 30 THEN 'Active' WHEN last_order_at >= valid_from - 90 THEN 'At Risk'
                WHEN last_order_at >= valid_from - 180 THEN 'Dormant' ELSE 'Churned' END AS engagement_status,
           cents AS lifetime_value_cents, valid_from
    FROM standings
), changes AS (
    FROM states
    QUALIFY (customer_segment, engagement_status) IS DISTINCT FROM
            lag((customer_segment, engagement_status)) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM changes
