SELECT event_timestamp::DATE AS event_date, (event_date < '2024-10-03') IS TRUE AS expired,
       count(*) AS rows_before, if(expired, 0, count(*)) AS rows_after
FROM raw_events
GROUP BY 1
