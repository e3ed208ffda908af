-- uses: contract_steps
SELECT old_status AS from_status, new_status AS to_status, count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY old_status) AS step_share
FROM contract_steps WHERE old_status IS NOT NULL GROUP BY old_status, new_status
