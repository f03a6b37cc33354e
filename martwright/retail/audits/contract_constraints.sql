WITH evaluated AS (
    SELECT customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1 AS id_primary_key,
           first_name IS NULL AS first_name_not_null,
           is_active IS NULL AS is_active_not_null,
           count(email) OVER (PARTITION BY email) > 1 AS email_unique,
           (email NOT LIKE '%@%.%') IS TRUE AS email_check,
           country_code IS NOT NULL
               AND country_code NOT IN (SELECT country_code FROM country_codes) AS country_foreign_key,
           (length(last_name) > 100) IS TRUE AS last_name_length
    FROM raw_customers
)
SELECT *, CASE WHEN violations = 0 THEN 'pass' WHEN constraint_name = 'is_active_not_null' THEN 'warn'
       ELSE 'error' END AS status
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM evaluated)
    ON COLUMNS(*) INTO NAME constraint_name VALUE violations)
