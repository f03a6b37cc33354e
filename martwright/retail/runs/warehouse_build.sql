SELECT model, materialization, row_count, distinct_ids, cents::BIGINT AS amount_cents
FROM (
    SELECT 'stg_customers', 'view', count(*), count(DISTINCT customer_id), NULL FROM @stg_customers
    UNION ALL
    SELECT 'stg_products', 'view', count(*), count(DISTINCT product_id), coalesce(sum(price_cents), 0)
    FROM @stg_products
    UNION ALL
    SELECT 'stg_orders', 'view', count(*), count(DISTINCT order_id), coalesce(sum(order_total_cents), 0)
    FROM @stg_orders
    UNION ALL
    SELECT 'dim_customers', 'table', count(*), count(DISTINCT customer_id),
           coalesce(sum((lifetime_value * 100)::HUGEINT), 0)
    FROM @dim_customers
    UNION ALL
    SELECT 'dim_products', 'table', count(*), count(DISTINCT product_id),
           coalesce(sum((total_revenue * 100)::HUGEINT), 0)
    FROM @dim_products
    UNION ALL
    SELECT 'fct_orders', 'table', count(*), count(DISTINCT order_id),
           coalesce(sum(order_total_cents) FILTER (is_completed), 0)
    FROM @fct_orders
) models(model, materialization, row_count, distinct_ids, cents)
