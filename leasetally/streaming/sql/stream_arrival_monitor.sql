SELECT period_end, received_at::DATE AS received_on, count(*) AS lease_rows,
       count(DISTINCT source_key) AS client_count, count(*) - count(lease_status) AS no_status_rows
FROM leases GROUP BY ALL
