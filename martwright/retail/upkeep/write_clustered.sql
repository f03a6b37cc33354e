SELECT unnest(['compound', 'interleaved']) AS layout, ordered_at::DATE AS order_date, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(order_total_cents), 0)::BIGINT AS total_cents
FROM raw_orders
GROUP BY order_date
