SELECT *, (1 + (loaded_at >= '2024-12-01')::INT + (loaded_at >= '2024-12-16')::INT)::BIGINT AS batch FROM raw_events
