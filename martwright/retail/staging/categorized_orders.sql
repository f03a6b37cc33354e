SELECT o.*, s.status_category, if(s.status_category = 'Completed', o.order_total_cents, NULL) AS earned_cents
FROM @stg_orders o LEFT JOIN order_status_mapping s USING (status_code)
