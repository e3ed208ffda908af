-- uses: brand_split
SELECT period_end, brand_key, lease_status, region, count(*) AS quantity
FROM brand_split
WHERE lease_status IS NOT NULL AND region IS NOT NULL AND brand_key IN (SELECT source_key FROM regional_clients)
GROUP BY ALL
