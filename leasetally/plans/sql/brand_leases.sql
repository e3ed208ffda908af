-- uses: rule_tests
SELECT * EXCLUDE (lease_no, target_key, negate, matched), target_key AS brand_key
FROM rule_tests WHERE matched <> negate
UNION ALL
SELECT *, source_key FROM leases ANTI JOIN split_rules USING (source_key)
