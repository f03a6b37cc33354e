WITH changes AS (
    FROM (SELECT DISTINCT *, [customer_name, email, is_deleted::VARCHAR] AS watched FROM crm_customers)
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id, customer_name, email, is_deleted, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM changes
