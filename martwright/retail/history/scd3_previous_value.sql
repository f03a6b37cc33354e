WITH steps AS (
    SELECT *, lag(city) OVER in_turn AS city_before,
           row_number() OVER in_turn > 1 AND city IS DISTINCT FROM lag(city) OVER in_turn AS moved
    FROM crm_customers
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id,
       last(city ORDER BY extracted_at) AS city_current,
       last(city_before ORDER BY extracted_at) FILTER (moved) AS city_previous,
       max(extracted_at) FILTER (moved) AS changed_at
FROM steps
GROUP BY customer_id
