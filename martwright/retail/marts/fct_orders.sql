WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_id
               ORDER BY ordered_at, order_id, product_id NULLS FIRST, quantity NULLS FIRST, status_code NULLS FIRST,
                        payment_method_code NULLS FIRST, order_total_cents NULLS FIRST, shipped_at NULLS FIRST,
                        delivered_at NULLS FIRST) AS place
    FROM @stg_orders
)
SELECT order_id, customer_id, product_id, full_name AS customer_name, email AS customer_email,
       country_code AS customer_country_code, country_name AS customer_country_name, region AS customer_region,
       product_name, product_category, price_amount AS product_unit_price, quantity, order_total_cents, order_total,
       status_code, status_name, status_category, is_final AS is_status_final,
       payment_method_code, payment_method_name, payment_category AS payment_method_category,
       ordered_at, order_date, shipped_at, delivered_at,
       date_diff('hour', ordered_at, shipped_at) AS hours_to_ship,
       date_diff('hour', shipped_at, delivered_at) AS hours_to_deliver,
       date_diff('hour', ordered_at, delivered_at) AS total_fulfillment_hours,
       is_shipped, is_delivered, place = 1 AS is_first_order,
       (status_category = 'Completed') IS TRUE AS is_completed,
       (status_category = 'Cancelled') IS TRUE AS is_cancelled,
       place AS customer_order_number,
       if(status_category = 'Completed', order_total, 0) AS net_revenue
FROM numbered
LEFT JOIN @stg_customers c USING (customer_id)
LEFT JOIN country_codes USING (country_code)
LEFT JOIN @stg_products p USING (product_id)
LEFT JOIN order_status_mapping USING (status_code)
LEFT JOIN payment_methods USING (payment_method_code)
