SELECT order_id, customer_id, net_revenue, status_code FROM @fct_orders WHERE net_revenue < 0
