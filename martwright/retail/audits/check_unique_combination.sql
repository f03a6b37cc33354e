SELECT email, region, count(*) AS row_count
FROM @stg_customers c LEFT JOIN country_codes USING (country_code)
WHERE email IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
