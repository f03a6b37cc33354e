WITH RECURSIVE above(member, category_id) AS (
    SELECT category_id, category_id FROM product_categories
    UNION
    SELECT member, parent_category_id FROM above JOIN product_categories USING (category_id)
), rooted(category_id, root_id, depth) AS (
    SELECT category_id, category_id, 0::BIGINT FROM product_categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, root_id, depth + 1
    FROM rooted r JOIN product_categories c ON c.parent_category_id = r.category_id
)
SELECT c.category_id, root_id, depth,
       count(DISTINCT member) AS subtree_categories,
       count(DISTINCT p.product_id) AS subtree_products,
       coalesce(sum(order_total_cents), 0)::BIGINT AS subtree_revenue_cents
FROM product_categories c
JOIN above a ON a.category_id = c.category_id
LEFT JOIN rooted r ON r.category_id = c.category_id
LEFT JOIN @current_catalog p ON p.category_id = a.member
LEFT JOIN @stg_orders o ON o.product_id = p.product_id
GROUP BY 1, 2, 3
