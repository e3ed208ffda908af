-- uses: brand_split
SELECT period_end, brand_key, lease_status, count(*) AS quantity
FROM brand_split
WHERE lease_status IS NOT NULL AND brand_key NOT IN (SELECT source_key FROM regional_clients)
GROUP BY ALL
