SELECT id, customer_id, md5(email) AS email_hash, * EXCLUDE (id, customer_id, email, loaded_at) FROM shop_orders
