WITH RECURSIVE seen AS @customer_appearances,
latest(customer_id, run, valid_from, valid_to) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP FROM crm_customers
    UNION ALL
    SELECT s.customer_id, s.run,
           if(present, greatest(updated_at, valid_from, valid_to), valid_from),
           if(present, NULL, coalesce(valid_to, if(extracted_at > valid_from, extracted_at, NULL)))
    FROM latest l JOIN seen s ON s.customer_id = l.customer_id AND s.run = l.run + 1
), versions AS (
    SELECT customer_id, valid_from, min(run) AS run,
           coalesce(max(valid_to), lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from)) AS valid_to
    FROM latest
    WHERE valid_from IS NOT NULL
    GROUP BY 1, 2
)
SELECT md5(length(customer_id::VARCHAR) || ':' || customer_id || length(valid_from::VARCHAR) || ':' || valid_from)
       AS scd_id,
       customer_id, customer_name, email, city, segment, updated_at AS scd_updated_at, valid_from, valid_to
FROM versions JOIN seen USING (customer_id, run)
