WITH winners AS (
    FROM @batched_events QUALIFY row_number() OVER (PARTITION BY batch, event_id ORDER BY loaded_at DESC) = 1
)
SELECT * EXCLUDE batch
FROM winners stored
WHERE NOT EXISTS (
    FROM winners later
    WHERE later.event_id = stored.event_id AND later.batch > stored.batch
      AND stored.event_timestamp >= if(later.batch = 2, DATE '2024-11-28', DATE '2024-12-13')
)
