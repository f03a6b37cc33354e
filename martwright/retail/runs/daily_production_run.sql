WITH gate AS (
    SELECT 'freshness' AS step,
           CASE WHEN age <= 12 * 3600 THEN 'pass' WHEN age <= 24 * 3600 THEN 'warn' ELSE 'error' END AS status,
           age AS measure
    FROM (SELECT date_sub('second', max(loaded_at), TIMESTAMP '2025-01-01') AS age FROM raw_events)
), counted(step, row_count) AS (
    SELECT 'dim_customers', count(*) FROM @stg_customers
    UNION ALL SELECT 'dim_products', count(*) FROM @stg_products
    UNION ALL SELECT 'fct_orders', count(*) FROM @fct_orders
    UNION ALL SELECT 'fct_events', count(DISTINCT event_id) FROM raw_events
    UNION ALL SELECT 'assert_no_orphan_orders', count(*) FROM @assert_no_orphan_orders
    UNION ALL SELECT 'assert_revenue_non_negative', count(*) FROM @assert_revenue_non_negative
)
SELECT * FROM gate
UNION ALL
SELECT step,
       CASE WHEN stale THEN 'skipped' WHEN step NOT LIKE 'assert%' THEN 'completed'
            WHEN row_count > 0 THEN 'warn' ELSE 'pass' END,
       if(stale, NULL, row_count)
FROM (SELECT *, (SELECT status = 'error' FROM gate) AS stale FROM counted)
