-- uses: coded_leases
SELECT period_end, customer, type_code, brand_key, contract_id, contract_name,
       (SELECT max(price) FROM prices p WHERE p.type_code = c.type_code) AS price
FROM coded_leases c WHERE type_code IS NOT NULL
