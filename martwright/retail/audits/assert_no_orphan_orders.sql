SELECT order_id, customer_id FROM @fct_orders f ANTI JOIN @stg_customers c USING (customer_id)
