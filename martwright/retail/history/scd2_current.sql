SELECT customer_id, customer_name, email, city, valid_from FROM @snap_customers WHERE valid_to IS NULL
