WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY period_end, source_key) AS size
    FROM (SELECT DISTINCT period_end, source_key, contract_id, contract_name FROM leases)
    WHERE contract_id IS NOT NULL AND contract_name IS NOT NULL
)
SELECT period_end, a.source_key AS key_a, b.source_key AS key_b, count(*) AS shared_contracts,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (period_end, contract_id, contract_name)
WHERE a.source_key < b.source_key
GROUP BY period_end, key_a, key_b, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
