-- uses: rule_tests
SELECT period_end, source_key, contract_id, contract_name, target_key, matched FROM rule_tests
