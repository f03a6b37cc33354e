SELECT customer_segment AS production_segment,
       CASE WHEN lifetime_value >= 1000 THEN 'VIP' WHEN lifetime_value >= 500 THEN 'Regular'
            WHEN lifetime_value >= 100 THEN 'Occasional' WHEN lifetime_value > 0 THEN 'New'
            ELSE 'Prospect' END AS preview_segment,
       count(DISTINCT customer_id) AS customers
FROM @dim_customers
GROUP BY 1, 2
