SELECT source_key, contract_id, period_end, min(lease_status) AS lease_status
FROM leases WHERE contract_id IS NOT NULL AND leases.lease_status IS NOT NULL
GROUP BY ALL
