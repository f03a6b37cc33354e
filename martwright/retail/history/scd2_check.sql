WITH states AS (
    SELECT *, if(present AND is_deleted IS NOT TRUE, [city, segment], NULL) AS watched FROM @customer_appearances
), changes AS (
    FROM states QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY customer_id ORDER BY run)
)
SELECT customer_id, email, city, segment, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to
FROM changes
QUALIFY watched IS NOT NULL
