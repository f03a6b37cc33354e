SELECT row_number() OVER (ORDER BY sum(earned_cents) DESC, customer_id) AS revenue_rank,
       customer_id, sum(earned_cents)::BIGINT AS revenue_cents, count(DISTINCT order_id) AS completed_orders
FROM @categorized_orders
WHERE customer_id IS NOT NULL AND earned_cents IS NOT NULL
GROUP BY customer_id
QUALIFY revenue_rank <= 10
