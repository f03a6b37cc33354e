SELECT user_id, session_number, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM @session_events
GROUP BY 1, 2
