WITH dim_customers AS @dim_customers, dim_products AS @dim_products, fct_orders AS @fct_orders
SELECT *, if(failures > 0, 'warn', 'pass') AS status
FROM (
    SELECT 'dim_customers', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT customer_id, full_name, email, total_orders, lifetime_value
        FROM dim_customers)) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_customers', 'customer_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_customers', 'email', 'unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY email HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_customers', 'customer_segment', 'accepted_values', count(*)
    FROM dim_customers WHERE customer_segment NOT IN ('VIP', 'Regular', 'Occasional', 'New', 'Prospect')
    UNION ALL
    SELECT 'dim_products', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT product_id, product_name, price_amount
        FROM dim_products)) ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_products', 'product_id', 'unique', count(*)
    FROM (SELECT 1 FROM dim_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_orders', name, 'not_null', value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (
        SELECT order_id, customer_id, product_id, quantity, order_total, ordered_at, net_revenue
        FROM fct_orders)) ON COLUMNS(*))
    UNION ALL
    SELECT 'fct_orders', 'order_id', 'unique', count(*)
    FROM (SELECT 1 FROM fct_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_orders', 'customer_id', 'relationships', count(customer_id)
    FROM fct_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_orders', 'product_id', 'relationships', count(product_id)
    FROM fct_orders ANTI JOIN dim_products USING (product_id)
) tests(table_name, column_name, test, failures)
