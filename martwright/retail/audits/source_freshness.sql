SELECT source, max_loaded_at, TIMESTAMP '2025-01-01' AS checked_at,
       date_sub('second', max_loaded_at, checked_at) AS age_seconds,
       CASE WHEN age_seconds <= warn_hours * 3600 THEN 'pass'
            WHEN age_seconds <= error_hours * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT 'raw_events', max(loaded_at), 1, 6 FROM raw_events WHERE event_timestamp >= '2024-12-25'
    UNION ALL SELECT 'raw_payments', max(loaded_at), 2, 6 FROM raw_payments
    UNION ALL SELECT 'shop_orders', max(loaded_at), 12, 24 FROM shop_orders
    UNION ALL SELECT 'catalog_prices', max(loaded_at), 12, 24 FROM catalog_prices
    UNION ALL SELECT 'crm_customers', max(extracted_at), 12, 24 FROM crm_customers
) feeds(source, max_loaded_at, warn_hours, error_hours)
