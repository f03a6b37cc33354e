SELECT date_trunc('month', updated_at)::DATE AS updated_month, count(DISTINCT batch) AS loads_before,
       1::BIGINT AS loads_after, count(*) AS row_count
FROM @batched_shop_orders
GROUP BY 1
