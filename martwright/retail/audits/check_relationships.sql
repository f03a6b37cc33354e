SELECT relation, orphan_value, count(*) AS row_count
FROM (
    SELECT 'raw_orders.customer_id', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_orders.product_id', product_id FROM raw_orders ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_payments.order_id', order_id FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_events.user_id', user_id FROM raw_events ANTI JOIN crm_customers ON user_id = customer_id
    UNION ALL
    SELECT 'product_categories.parent_category_id', c.parent_category_id
    FROM product_categories c ANTI JOIN product_categories p ON c.parent_category_id = p.category_id
) orphans(relation, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY 1, 2
