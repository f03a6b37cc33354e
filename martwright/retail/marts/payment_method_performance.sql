SELECT date_trunc('month', paid_at)::DATE AS paid_month,
       CASE payment_method WHEN 'credit_card' THEN 'Card' WHEN 'wallet' THEN 'Wallet'
            WHEN 'bank_transfer' THEN 'Bank' ELSE 'Unknown' END AS method_label,
       count(*) FILTER (amount > 0) AS charges,
       count(*) FILTER (amount > 0 AND payment_status = 'succeeded') AS succeeded,
       (sum(amount) FILTER (amount > 0 AND payment_status = 'succeeded'))::BIGINT AS collected_cents,
       (sum(-amount) FILTER (amount < 0 AND payment_status = 'succeeded'))::BIGINT AS refunded_cents,
       succeeded / nullif(charges, 0) AS success_rate,
       coalesce(refunded_cents, 0) / collected_cents AS refund_rate
FROM (SELECT DISTINCT * FROM raw_payments)
WHERE paid_at IS NOT NULL
GROUP BY 1, 2
