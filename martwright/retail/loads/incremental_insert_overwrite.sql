SELECT event_date, event_type, count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS user_count,
       max(max(batch)) OVER (PARTITION BY event_date) AS run_number
FROM (SELECT *, event_timestamp::DATE AS event_date FROM @batched_events)
WHERE event_date IS NOT NULL
GROUP BY 1, 2
