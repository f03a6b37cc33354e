SELECT slot, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
       coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM (
    SELECT DISTINCT 'live' AS slot, * FROM raw_payments
    UNION ALL
    SELECT 'previous', * FROM raw_payments WHERE loaded_at < '2024-12-01'
)
GROUP BY 1, 2
