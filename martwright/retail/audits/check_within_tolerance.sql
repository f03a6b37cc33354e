SELECT *, abs(value1::HUGEINT - value2) / value2 * 100 AS diff_pct
FROM (
    SELECT order_id, product_id, order_total_cents AS value1,
           TRY_CAST(quantity::HUGEINT * price_cents AS BIGINT) AS value2
    FROM @stg_orders o JOIN raw_products USING (product_id)
)
WHERE value2 > 0 AND abs(value1::HUGEINT - value2) * 100 > value2
