-- uses: split_targets, coded_leases
WITH events AS (
    SELECT period_end, source_key, 'exported' AS fate FROM leases
    UNION ALL
    SELECT period_end, source_key, 'dropped' FROM split_targets WHERE len(brand_keys) = 0
    UNION ALL
    SELECT period_end, source_key, unnest(['copied' FOR brand IN brand_keys[2:]]) FROM split_targets
    UNION ALL
    SELECT period_end, source_key,
           CASE WHEN customer IS NULL THEN 'unmapped' WHEN lease_status IS NULL THEN 'no_status'
                WHEN regional AND region IS NULL THEN 'no_region'
                WHEN type_code IN (SELECT type_code FROM prices) THEN 'priced' ELSE 'unpriced' END
    FROM coded_leases
)
SELECT period_end, source_key,
       count(*) FILTER (fate = 'exported') AS exported, count(*) FILTER (fate = 'dropped') AS dropped,
       count(*) FILTER (fate = 'copied') AS copied, count(*) FILTER (fate = 'unmapped') AS unmapped,
       count(*) FILTER (fate = 'no_status') AS no_status, count(*) FILTER (fate = 'no_region') AS no_region,
       count(*) FILTER (fate = 'unpriced') AS unpriced, count(*) FILTER (fate = 'priced') AS priced
FROM events GROUP BY ALL
