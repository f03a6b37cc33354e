WITH feed AS (FROM @batched_shop_orders WHERE id IS NOT NULL),
taken AS (
    SELECT *, 1 AS run FROM feed WHERE batch = 1
    UNION ALL
    SELECT *, 2 FROM feed
    WHERE batch <= 2
      AND updated_at > (SELECT coalesce(max(updated_at) - INTERVAL 72 HOUR, '-infinity') FROM feed WHERE batch = 1)
    UNION ALL
    SELECT *, 3 FROM feed
    WHERE updated_at > (SELECT coalesce(max(updated_at) - INTERVAL 72 HOUR, '-infinity') FROM feed WHERE batch <= 2)
)
SELECT id, customer_id, status, total_price, updated_at, loaded_at
FROM taken
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, updated_at DESC, loaded_at DESC) = 1
