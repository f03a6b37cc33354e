WITH a AS (SELECT order_id, order_total_cents AS amount FROM raw_orders),
     b AS (SELECT order_id, amount FROM raw_payments WHERE payment_status = 'succeeded')
SELECT order_id, amount, 'a' AS side, count(*) AS surplus FROM (FROM a EXCEPT ALL FROM b) GROUP BY 1, 2
UNION ALL
SELECT order_id, amount, 'b', count(*) FROM (FROM b EXCEPT ALL FROM a) GROUP BY 1, 2
