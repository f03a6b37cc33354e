WITH opening AS (
    FROM (SELECT DISTINCT * FROM catalog_prices)
    QUALIFY price_updated_at > coalesce(max(price_updated_at) OVER (
        PARTITION BY product_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity')
)
SELECT md5(length(product_id::VARCHAR) || ':' || product_id
           || length(price_updated_at::VARCHAR) || ':' || price_updated_at) AS scd_id,
       product_id, product_name, category_id, price, unit_cost, price_updated_at AS valid_from,
       lead(price_updated_at) OVER (PARTITION BY product_id ORDER BY price_updated_at) AS valid_to
FROM opening
