SELECT o_orderkey AS order_id, count(l_orderkey) AS line_count, sum(l_extendedprice) AS total_items
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY o_orderkey
