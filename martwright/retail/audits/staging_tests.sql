WITH stg_customers AS @stg_customers, stg_products AS @stg_products, stg_orders AS @stg_orders
SELECT *, if(failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'stg_customers', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT customer_id, first_name, last_name, full_name, email, country_code
        FROM stg_customers)) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_customers', 'email', 'unique', count(*)
    FROM (SELECT 1 FROM stg_customers GROUP BY email HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_customers', 'country_code', 'relationships', count(country_code)
    FROM stg_customers ANTI JOIN country_codes USING (country_code)
    UNION ALL
    SELECT 'stg_products', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT product_id, product_name, price_cents, price_amount
        FROM stg_products)) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT order_id, customer_id, product_id, quantity, status_code, payment_method_code, order_total, ordered_at
        FROM stg_orders)) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'customer_id', 'relationships', count(customer_id)
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_orders', 'product_id', 'relationships', count(product_id)
    FROM stg_orders ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'stg_orders', 'status_code', 'relationships', count(status_code)
    FROM stg_orders ANTI JOIN order_status_mapping USING (status_code)
) tests(table_name, column_name, test, failures)
