SELECT *, if(failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'raw_customers', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT customer_id, first_name, last_name, email, country_code
        FROM raw_customers)) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_customers', 'email', 'unique', count(*)
    FROM (SELECT 1 FROM raw_customers GROUP BY email HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_customers', 'country_code', 'relationships', count(country_code)
    FROM raw_customers ANTI JOIN country_codes USING (country_code)
    UNION ALL
    SELECT 'raw_products', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT product_id, product_name, price_cents
        FROM raw_products)) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_orders', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT order_id, customer_id, product_id, quantity, status_code, payment_method_code, order_total_cents,
               ordered_at
        FROM raw_orders)) ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_orders', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM raw_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_orders', 'customer_id', 'relationships', count(customer_id)
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_orders', 'product_id', 'relationships', count(product_id)
    FROM raw_orders ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_orders', 'status_code', 'relationships', count(status_code)
    FROM raw_orders ANTI JOIN order_status_mapping USING (status_code)
    UNION ALL
    SELECT 'raw_orders', 'payment_method_code', 'relationships', count(payment_method_code)
    FROM raw_orders ANTI JOIN payment_methods USING (payment_method_code)
) tests(table_name, column_name, test, failures)
