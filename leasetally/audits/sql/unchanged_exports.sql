WITH exports AS (
    SELECT period_end, source_key, count(*) AS lease_rows,
           list_sort(list([contract_id, contract_name, lease_status, region, expiry_date::VARCHAR, remarks]))
               AS content
    FROM leases GROUP BY period_end, source_key
)
SELECT e.period_end, e.source_key, e.lease_rows
FROM exports e
JOIN exports b ON b.source_key = e.source_key AND date_diff('month', b.period_end, e.period_end) = 1
WHERE e.content IS NOT DISTINCT FROM b.content
