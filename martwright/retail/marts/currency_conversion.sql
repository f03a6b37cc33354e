WITH payments AS (
    SELECT DISTINCT payment_id, paid_at, amount, upper(trim(currency, ' ')) AS currency_code FROM raw_payments
), priced AS (
    SELECT p.*, if(currency_code = 'USD', 1, r.rate)::DECIMAL(12, 6) AS rate, effective_date AS rate_date
    FROM payments p
    LEFT JOIN currency_rates r
        ON upper(trim(from_currency, ' ')) = currency_code AND currency_code != 'USD'
       AND upper(trim(to_currency, ' ')) = 'USD' AND r.rate > 0 AND effective_date <= paid_at::DATE
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY effective_date DESC, rate_id DESC) = 1
)
SELECT *, round(amount::DECIMAL(20, 0) * rate * 0.01, 2)::DECIMAL(26, 2) AS converted_amount,
       CASE WHEN amount IS NULL THEN 'no_amount' WHEN rate IS NULL THEN 'no_rate' ELSE 'converted' END AS outcome
FROM priced
