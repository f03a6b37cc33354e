WITH feed AS (FROM @batched_shop_orders WHERE id IS NOT NULL),
unrefreshed AS (
    FROM feed
    WHERE batch = 1 OR updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM feed WHERE batch = 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT n.* EXCLUDE email,
       CASE WHEN u.id IS NULL THEN 'added' WHEN u.loaded_at != n.loaded_at THEN 'corrected'
           ELSE 'unchanged' END AS repair
FROM @newest_shop_orders n LEFT JOIN unrefreshed u ON u.id = n.id
