-- uses: rule_tests
SELECT lease_no, period_end, source_key, contract_id, contract_name, lease_status,
       coalesce(list(target_key ORDER BY target_key) FILTER (matched <> negate), []) AS brand_keys
FROM rule_tests GROUP BY ALL
