SELECT check_name, severity, failures, least(failures, 100) AS stored_rows,
       CASE WHEN severity = 'error' AND failures > error_above THEN 'error'
            WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS status
FROM (VALUES
    ('email_not_null', 'error', 5, 10, (SELECT count(*) FROM raw_customers WHERE email IS NULL)),
    ('active_country_not_null', 'warn', 0, 0,
        (SELECT count(*) FROM raw_customers WHERE is_active AND country_code IS NULL)),
    ('order_id_unique', 'error', 0, 0,
     (SELECT count(order_id)
      FROM (SELECT order_id FROM raw_orders WHERE ordered_at >= '2024-01-01' GROUP BY 1 HAVING count(*) > 1))),
    ('quantity_limit', 'error', 0, 0, (SELECT count(*) FROM raw_orders WHERE quantity > 1000)),
    ('delivered_needs_shipped', 'error', 0, 0, (SELECT count(delivered_at) FROM raw_orders WHERE shipped_at IS NULL))
) checks(check_name, severity, warn_above, error_above, failures)
