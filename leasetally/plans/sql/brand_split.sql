-- uses: brand_leases
SELECT period_end, source_key, brand_key, contract_id, contract_name, lease_status, region FROM brand_leases
