SELECT customer_id, customer_name, email, city, segment, is_deleted, extracted_at AS last_seen_at
FROM crm_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
