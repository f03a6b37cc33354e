SELECT id AS order_id, customer_id, updated_at, total_price AS order_total, discount_amount,
       (total_price - discount_amount)::DECIMAL(11, 2) AS net_revenue
FROM @current_shop_orders
WHERE status = 'completed' AND is_test IS NOT TRUE
