-- Mean order value by nation and priority.
SELECT n_name AS nation_name,
       r_name AS region_name,
       avg(o_totalprice) FILTER (o_orderpriority = '1-URGENT') AS urgent,
       avg(o_totalprice) FILTER (o_orderpriority = '2-HIGH') AS high,
       avg(o_totalprice) FILTER (o_orderpriority = '3-MEDIUM') AS medium,
       avg(o_totalprice) FILTER (o_orderpriority = '4-NOT SPECIFIED') AS not_specified,
       avg(o_totalprice) FILTER (o_orderpriority = '5-LOW') AS low
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
