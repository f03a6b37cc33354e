SELECT * FROM catalog_prices
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_updated_at DESC, loaded_at DESC) = 1
