SELECT period_end, source_key, contract_id, count(*) AS copies, count(DISTINCT lease_status) AS statuses,
       count(DISTINCT [contract_name, lease_status, region]) = 1 AS identical
FROM leases WHERE contract_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
