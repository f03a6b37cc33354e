WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM (SELECT customer_id, email FROM raw_customers UNION SELECT customer_id, email FROM crm_customers)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts a JOIN accounts b USING (address)
    WHERE address LIKE '_%@%.%' AND address NOT LIKE '%@%@%' AND address NOT LIKE '%.invalid'
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
