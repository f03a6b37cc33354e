SELECT paid_at::DATE AS paid_date,
       CASE payment_method WHEN 'credit_card' THEN 'Card' WHEN 'wallet' THEN 'Wallet'
            WHEN 'bank_transfer' THEN 'Bank' ELSE 'Unknown' END AS method_label,
       count(*) AS attempts,
       count(*) FILTER (payment_status = 'succeeded') AS succeeded,
       count(*) FILTER (payment_status = 'failed') AS failed,
       sum(amount) FILTER (payment_status = 'succeeded') / 100 AS collected,
       if(failed = 0, 0, succeeded / failed) AS succeeded_per_failed
FROM (SELECT DISTINCT * FROM raw_payments)
WHERE paid_at >= '2024-01-01'
GROUP BY 1, 2
