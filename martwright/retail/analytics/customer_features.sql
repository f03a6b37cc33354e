SELECT c.customer_id, o.*, e.*
FROM (SELECT DISTINCT customer_id FROM @stg_customers) c
JOIN LATERAL (
    SELECT count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (ordered_at >= '2024-07-03') AS orders_90d,
           coalesce(sum(order_total_cents), 0)::BIGINT AS spend_cents,
           DATE '2024-10-01' - max(order_date) AS days_since_order
    FROM @stg_orders s
    WHERE s.customer_id = c.customer_id AND ordered_at < '2024-10-01'
) o ON true
JOIN LATERAL (
    SELECT count(DISTINCT event_id) AS events_30d, count(DISTINCT event_timestamp::DATE) AS active_days_30d
    FROM raw_events
    WHERE user_id = c.customer_id AND event_timestamp >= '2024-09-01' AND event_timestamp < '2024-10-01'
      AND loaded_at < '2024-10-01'
) e ON true
