SELECT DISTINCT source_key, received_at::DATE AS as_of, date_trunc('month', as_of + 5)::DATE - 1 AS billed_period_end
FROM leases
