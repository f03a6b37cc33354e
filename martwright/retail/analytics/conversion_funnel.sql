WITH visits AS (
    SELECT min(event_timestamp)::DATE AS session_date, list((event_type, event_timestamp)) AS events
    FROM @session_events
    GROUP BY user_id, session_number
), viewed AS (
    SELECT *, list_min([e[2] FOR e IN events IF e[1] = 'product_view']) AS at_1 FROM visits
), filled AS (
    SELECT *, list_min([e[2] FOR e IN events IF e[1] = 'add_to_cart' AND e[2] >= at_1]) AS at_2 FROM viewed
), checked_out AS (
    SELECT *, list_min([e[2] FOR e IN events IF e[1] = 'checkout' AND e[2] >= at_2]) AS at_3 FROM filled
), bought AS (
    SELECT *, list_min([e[2] FOR e IN events IF e[1] = 'purchase' AND e[2] >= at_3]) AS at_4 FROM checked_out
), daily AS (
    SELECT session_date, [count(*), count(at_1), count(at_2), count(at_3), count(at_4)] AS reached FROM bought GROUP BY 1
)
SELECT session_date, step_number, ['product_view', 'add_to_cart', 'checkout', 'purchase'][step_number] AS step_name,
       reached[1] AS total_sessions, reached[step_number + 1] AS reached_sessions,
       coalesce(reached_sessions / nullif(reached[step_number], 0), 0) AS conversion_rate
FROM daily, range(1, 5) steps(step_number)
