WITH RECURSIVE trails AS (
    SELECT period_end, source_key, contract_id, contract_name, source_key AS brand_key, []::VARCHAR[] AS earlier
    FROM leases
    UNION ALL
    SELECT t.period_end, t.source_key, t.contract_id, t.contract_name, r.target_key,
           list_append(t.earlier, t.brand_key)
    FROM trails t JOIN split_rules r ON r.source_key = t.brand_key
    WHERE NOT list_contains(t.earlier, t.brand_key)
      AND r.negate <> (
          coalesce(list_bool_or([starts_with(t.contract_name, p) FOR p IN r.name_prefixes]), false)
          OR coalesce(list_bool_or([starts_with(t.contract_id, p) FOR p IN r.id_prefixes]), false))
)
SELECT period_end, source_key, brand_key, count(*) AS lease_rows, max(len(earlier))::INTEGER AS depth
FROM trails
WHERE list_contains(earlier, brand_key) OR brand_key NOT IN (SELECT source_key FROM split_rules)
GROUP BY ALL
