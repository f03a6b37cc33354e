SELECT customer_id, 'valid_email' AS rule, email AS failing_value FROM raw_customers WHERE email NOT LIKE '%@%.%'
UNION ALL
SELECT customer_id, 'email_pattern', email
FROM raw_customers
WHERE NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+')
UNION ALL
SELECT customer_id, 'last_name_length', last_name FROM raw_customers WHERE length(last_name) NOT BETWEEN 1 AND 255
UNION ALL
SELECT customer_id, 'first_name_blank', first_name FROM raw_customers WHERE trim(first_name, ' ') = ''
