-- uses: brand_leases, customer_directory
SELECT b.* REPLACE (CASE WHEN r.source_key IS NOT NULL THEN b.region END AS region),
       d.customer, r.source_key IS NOT NULL AS regional,
       CASE WHEN NOT regional THEN b.lease_status
            WHEN b.region IN ('North America', 'United States') THEN b.lease_status || ' - Domestic'
            WHEN b.region IS NOT NULL THEN b.lease_status || ' - International' END AS line_type,
       d.customer || '_' || line_type
           || if(regional AND b.region NOT IN ('North America', 'United States'), ' - ' || b.region, '')
           AS type_code
FROM brand_leases b
LEFT JOIN regional_clients r ON r.source_key = b.brand_key
LEFT JOIN customer_directory d ON d.source_key = b.brand_key
