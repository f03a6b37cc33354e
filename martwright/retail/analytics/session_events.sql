WITH latest AS (
    SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
), paused AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                                + INTERVAL 1800 SECOND AS after_pause
    FROM latest
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT *, 1 + count(nullif(after_pause, false)) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_number
FROM paused
