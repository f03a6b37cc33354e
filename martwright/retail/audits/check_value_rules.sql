WITH evaluated AS (
    SELECT DISTINCT payment_id,
           payment_status NOT IN ('succeeded', 'pending', 'failed') AS accepted_status,
           upper(currency) NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'CAD', 'AUD', 'CHF') AS valid_currency,
           amount <= 0 AS positive_amount,
           amount NOT BETWEEN 0 AND 1000000 AS amount_range,
           paid_at > '2025-01-01' AS not_in_future,
           payment_status = 'succeeded' AND paid_at IS NULL AS paid_at_required,
           paid_at > loaded_at AS paid_before_load
    FROM raw_payments
)
SELECT payment_id, rule FROM (UNPIVOT evaluated ON COLUMNS(* EXCLUDE payment_id) INTO NAME rule VALUE broken) WHERE broken
