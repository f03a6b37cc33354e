WITH feed AS @batched_events,
after_1 AS (
    SELECT *, 1::BIGINT AS run_number FROM feed WHERE batch = 1
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), after_2 AS (
    FROM (FROM after_1 UNION ALL
          SELECT *, 2 FROM feed
          WHERE batch <= 2
              AND event_timestamp > ALL (SELECT max(event_timestamp) AS t FROM after_1 HAVING t IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_number DESC, loaded_at DESC) = 1
), after_3 AS (
    FROM (FROM after_2 UNION ALL
          SELECT *, 3 FROM feed
          WHERE event_timestamp > ALL (SELECT max(event_timestamp) AS t FROM after_2 HAVING t IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run_number DESC, loaded_at DESC) = 1
)
SELECT * EXCLUDE (batch, run_number), event_timestamp::DATE AS event_date, run_number FROM after_3
