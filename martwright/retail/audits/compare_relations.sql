WITH aged AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY extracted_at DESC) AS age FROM crm_customers),
compared AS (
    SELECT customer_id, a.age IS NOT NULL AS in_a, b.age IS NOT NULL AS in_b,
           concat_ws(',', if(a.city IS DISTINCT FROM b.city, 'city', NULL),
                          if(a.customer_name IS DISTINCT FROM b.customer_name, 'customer_name', NULL),
                          if(a.email IS DISTINCT FROM b.email, 'email', NULL),
                          if(a.is_deleted IS DISTINCT FROM b.is_deleted, 'is_deleted', NULL),
                          if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
                          if(a.segment IS DISTINCT FROM b.segment, 'segment', NULL)) AS differing
    FROM (FROM aged WHERE age = 2) a FULL JOIN (FROM aged WHERE age = 1) b USING (customer_id)
)
SELECT customer_id,
       CASE WHEN NOT in_b THEN 'only_in_a' WHEN NOT in_a THEN 'only_in_b'
            WHEN differing = '' THEN 'identical' ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM compared
