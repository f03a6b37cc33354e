SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS product_category,
       price_cents,
       price_cents / 100 AS price_amount,
       upper(trim(currency_code, ' ')) AS currency_code,
       is_available IS NOT FALSE AS is_available
FROM raw_products
WHERE product_id IS NOT NULL
