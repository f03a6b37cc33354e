SELECT country_name, count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
       coalesce(sum(order_total_cents), 0)::BIGINT AS total_cents
FROM raw_orders JOIN @stg_customers c USING (customer_id) LEFT JOIN country_codes USING (country_code)
GROUP BY country_name
