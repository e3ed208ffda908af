-- uses: contract_steps
SELECT period_end, source_key, contract_id,
       CASE WHEN old_status IS NULL THEN 'added' WHEN new_status IS NULL THEN 'removed' ELSE 'changed' END
           AS movement,
       old_status, new_status
FROM contract_steps WHERE old_status IS DISTINCT FROM new_status
