-- uses: coded_leases
SELECT period_end, brand_key, lease_status, region, customer, line_type, type_code, count(*) AS quantity
FROM coded_leases WHERE type_code IS NOT NULL
GROUP BY ALL
