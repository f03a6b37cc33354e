WITH accounts AS (
    SELECT customer_id, if(email LIKE '%@%.%', lower(trim(email, ' ')), NULL) AS email, first_name, last_name,
           created_at
    FROM raw_customers
    WHERE customer_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY email, if(email IS NULL, customer_id, NULL)) AS source_rows
FROM accounts
QUALIFY row_number() OVER (PARTITION BY email, if(email IS NULL, customer_id, NULL)
                           ORDER BY created_at NULLS LAST, customer_id, first_name NULLS LAST, last_name NULLS LAST) = 1
