SELECT 'dev' AS target, least(count(*), 10000) AS row_count, 6::BIGINT AS column_count FROM raw_events
UNION ALL SELECT 'prod', count(*), 6 FROM raw_events
UNION ALL SELECT 'dry_run', 0, 6
