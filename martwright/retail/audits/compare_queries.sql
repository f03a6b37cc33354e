WITH a AS (SELECT customer_id, lower(trim(email, ' ')) FROM raw_customers),
     b AS (SELECT customer_id, lower(trim(email, ' ')) FROM crm_customers
           WHERE extracted_at = (SELECT max(extracted_at) FROM crm_customers))
SELECT *, row_count / sum(row_count) OVER () * 100 AS percent_of_total
FROM (
    SELECT true, true, count(*) FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT true, false, count(*) FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL SELECT false, true, count(*) FROM (FROM b EXCEPT ALL FROM a)
) sides(in_a, in_b, row_count)
WHERE row_count > 0
