SELECT * REPLACE (
           TRY_CAST(regexp_extract(total_price, money, 1) AS DECIMAL(10, 2)) AS total_price,
           TRY_CAST(regexp_extract(subtotal_price, money, 1) AS DECIMAL(10, 2)) AS subtotal_price,
           TRY_CAST(regexp_extract(discount_amount, money, 1) AS DECIMAL(10, 2)) AS discount_amount)
FROM (SELECT *, '^ *(-?[0-9]{1,8}(\.[0-9]{1,2})?) *$' AS money FROM shop_orders)
WHERE id IS NOT NULL
