SELECT source_key, contract_id, first(l.lease_status ORDER BY period_end DESC, l.lease_status) AS lease_status,
       min(period_end) AS first_period_end, max(period_end) AS last_period_end,
       count(DISTINCT period_end)::INTEGER AS month_count
FROM leases l WHERE contract_id IS NOT NULL AND l.lease_status IS NOT NULL
GROUP BY source_key, contract_id
