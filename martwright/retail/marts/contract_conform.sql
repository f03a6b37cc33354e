SELECT customer_id, md5(length(customer_id::VARCHAR) || ':' || customer_id) AS customer_key,
       first_name, last_name, email, country_code, customer_segment, total_orders,
       TRY_CAST(lifetime_value AS DECIMAL(12, 2)) AS lifetime_value,
       first_order_at::DATE AS first_order_date, last_order_at::DATE AS last_order_date, is_active
FROM @dim_customers
