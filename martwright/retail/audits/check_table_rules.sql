SELECT 'row_count' AS rule, count(*) AS observed, count(*) BETWEEN 1 AND 1000000 AS passed FROM raw_events
UNION ALL
SELECT 'not_constant', count(DISTINCT user_id), count(DISTINCT user_id) != 1 FROM raw_events
UNION ALL
SELECT 'at_least_one', count(event_properties), count(event_properties) >= 1 FROM raw_events
UNION ALL
SELECT 'distinct_count', count(DISTINCT event_type), count(DISTINCT event_type) = 8 FROM raw_events
UNION ALL
SELECT 'recency', count(*), count(*) >= 1 FROM raw_events WHERE event_timestamp >= '2024-12-31'
