WITH totals AS (
    SELECT (SELECT coalesce(sum(earned_cents), 0) FROM @categorized_orders) AS total_debits,
           (SELECT coalesce(sum(amount), 0)
               FROM (SELECT DISTINCT * FROM raw_payments) WHERE payment_status = 'succeeded')
               AS total_credits
)
SELECT (COLUMNS(*)::DECIMAL(30, 0) * 0.01)::DECIMAL(24, 2)
FROM (SELECT *, total_debits - total_credits AS imbalance FROM totals WHERE abs(total_debits - total_credits) > 1)
