SELECT source_key, last(m.customer ORDER BY line_no) AS customer, count(*) AS entries,
       count(DISTINCT m.customer) > 1 AS conflicting
FROM customer_map m
WHERE source_key IS NOT NULL AND m.customer IS NOT NULL
GROUP BY source_key
