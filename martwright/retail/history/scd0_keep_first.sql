SELECT customer_id, customer_name, email, city, segment, extracted_at AS first_seen_at
FROM crm_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) = 1
