WITH labelled AS (
    SELECT user_id, event_id, replace(lower(trim(event_type, ' ')), ' ', '_') || '_count' AS column_name
    FROM raw_events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL
), cells AS (
    SELECT user_id, unnest((SELECT list(DISTINCT column_name) FROM labelled)) AS column_name
    FROM (SELECT DISTINCT user_id FROM labelled)
)
SELECT user_id, column_name, count(event_id) AS event_count
FROM cells LEFT JOIN labelled USING (user_id, column_name)
GROUP BY 1, 2
