WITH charged AS (
    SELECT order_id, sum(amount) AS cents
    FROM (SELECT DISTINCT * FROM raw_payments)
    WHERE payment_status = 'succeeded' AND amount > 0
    GROUP BY order_id
)
SELECT order_id,
       (order_total_cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS order_total,
       (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS calculated_total,
       ((order_total_cents - cents)::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS difference
FROM @stg_orders o JOIN charged USING (order_id)
WHERE abs(order_total_cents - cents) > 1
