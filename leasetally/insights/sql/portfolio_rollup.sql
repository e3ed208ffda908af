SELECT period_end, ['both', 'status', 'territory', 'all'][grouping(lease_status, territory) + 1] AS breakdown,
       lease_status, territory, count(*) AS lease_rows, count(DISTINCT source_key) AS client_count
FROM (
    SELECT *, CASE WHEN region IS NULL THEN 'Unknown'
                   WHEN region IN ('North America', 'United States') THEN 'Domestic'
                   ELSE 'International' END AS territory
    FROM leases WHERE lease_status IS NOT NULL
)
GROUP BY period_end, CUBE (lease_status, territory)
