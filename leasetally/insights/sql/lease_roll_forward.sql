-- uses: contract_steps
SELECT period_end, source_key, lease_status,
       count(*) FILTER (old_status = lease_status) AS opening,
       count(*) FILTER (old_status IS NULL) AS added,
       count(*) FILTER (old_status <> lease_status) AS moved_in,
       count(*) FILTER (new_status <> lease_status) AS moved_out,
       count(*) FILTER (new_status IS NULL) AS removed,
       count(*) FILTER (new_status = lease_status) AS closing
FROM (SELECT *, unnest(list_distinct([old_status, new_status])) AS lease_status FROM contract_steps)
GROUP BY period_end, source_key, lease_status
