SELECT product_id, product_name, category_id FROM @current_catalog p ANTI JOIN product_categories USING (category_id)
