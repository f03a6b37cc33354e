WITH journal AS (
    SELECT order_id, ordered_at AS posted_at, earned_cents AS debit, 0 AS credit FROM @categorized_orders
    UNION ALL
    SELECT order_id, paid_at, 0, amount FROM (SELECT DISTINCT * FROM raw_payments) WHERE payment_status = 'succeeded'
), balances AS (
    SELECT month::DATE AS close_month, sum(debit - credit) AS balance,
           sum(debit) FILTER (posted_at >= month) AS debit, sum(credit) FILTER (posted_at >= month) AS credit
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) months(month)
    LEFT JOIN journal ON posted_at < month + INTERVAL 1 MONTH AND order_id + debit + credit IS NOT NULL
    GROUP BY month, order_id
)
SELECT close_month, coalesce(sum(debit), 0)::BIGINT AS debit_cents, coalesce(sum(credit), 0)::BIGINT AS credit_cents,
       sum(greatest(balance, 0))::BIGINT AS receivable_cents, count(*) FILTER (balance > 0) AS open_orders,
       sum(greatest(-balance, 0))::BIGINT AS prepaid_cents, count(*) FILTER (balance < 0) AS prepaid_orders,
       receivable_cents - prepaid_cents AS closing_cents
FROM balances
GROUP BY 1
