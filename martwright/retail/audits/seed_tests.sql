SELECT *, if(failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'country_codes', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT country_code, country_name
        FROM country_codes)) ON COLUMNS(*))
    UNION ALL
    SELECT 'country_codes', 'country_code', 'unique', count(*)
    FROM (SELECT 1 FROM country_codes GROUP BY country_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'order_status_mapping', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT status_code, status_name
        FROM order_status_mapping)) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_status_mapping', 'status_code', 'unique', count(*)
    FROM (SELECT 1 FROM order_status_mapping GROUP BY status_code HAVING count(*) > 1)
    UNION ALL
    SELECT 'order_status_mapping', 'status_category', 'accepted_values', count(*)
    FROM order_status_mapping WHERE status_category NOT IN ('In Progress', 'Completed', 'Cancelled')
    UNION ALL
    SELECT 'payment_methods', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT payment_method_code, payment_method_name
        FROM payment_methods)) ON COLUMNS(*))
    UNION ALL
    SELECT 'payment_methods', 'payment_method_code', 'unique', count(*)
    FROM (SELECT 1 FROM payment_methods GROUP BY payment_method_code HAVING count(*) > 1)
) tests(table_name, column_name, test, failures)
UNION ALL
SELECT * FROM @source_tests WHERE column_name IN ('customer_id', 'email', 'product_id', 'price_cents', 'order_id')
