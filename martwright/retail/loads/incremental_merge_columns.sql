WITH feed AS (FROM @batched_shop_orders WHERE id IS NOT NULL),
taken AS (
    FROM feed
    WHERE updated_at > (SELECT coalesce(max(updated_at), '-infinity')
        FROM feed earlier WHERE earlier.batch < feed.batch)
), inserted AS (
    FROM taken QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch, updated_at DESC, loaded_at DESC) = 1
), updated AS (
    FROM taken QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch DESC, updated_at DESC, loaded_at DESC) = 1
)
SELECT id, inserted.customer_id, inserted.total_price, updated.status, inserted.created_at, updated.updated_at
FROM inserted JOIN updated USING (id)
