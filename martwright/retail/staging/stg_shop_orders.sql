SELECT id AS order_id, customer_id, total_price AS order_total, subtotal_price AS order_subtotal, discount_amount,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(try_strptime(replace(created_at, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')))
       END AS ordered_at,
       updated_at,
       lower(trim(email, ' ')) AS customer_email,
       upper(currency) AS currency_code,
       (cancelled = 'true') IS TRUE AS is_cancelled,
       loaded_at
FROM @priced_shop_orders
