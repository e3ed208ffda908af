-- uses: numbered_leases
SELECT l.*, r.target_key, r.negate,
       coalesce(list_bool_or([starts_with(l.contract_name, p) FOR p IN r.name_prefixes]), false)
       OR coalesce(list_bool_or([starts_with(l.contract_id, p) FOR p IN r.id_prefixes]), false) AS matched
FROM numbered_leases l JOIN split_rules r USING (source_key)
