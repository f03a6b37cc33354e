SELECT customer_id, if(covered_until < valid_from, 'gap', 'overlap') AS finding, covered_until, valid_from
FROM (
    SELECT *, lag(valid_to, 1, valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS covered_until
    FROM @snap_customers
)
WHERE covered_until IS DISTINCT FROM valid_from
