-- Every customer in every extract, numbered by run, with nulls where the extract lacks the customer.
SELECT *, updated_at IS NOT NULL AS present, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS run
FROM (
    SELECT customer_id, unnest((SELECT list(DISTINCT extracted_at) FROM crm_customers)) AS extracted_at
    FROM (SELECT DISTINCT customer_id FROM crm_customers)
) LEFT JOIN (SELECT DISTINCT * FROM crm_customers) USING (customer_id, extracted_at)
