-- uses: split_targets
SELECT period_end, source_key, contract_id, contract_name, lease_status,
       if(len(brand_keys) = 0, 'no_brand', 'several_brands') AS problem, brand_keys
FROM split_targets WHERE len(brand_keys) <> 1
