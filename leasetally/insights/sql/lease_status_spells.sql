-- uses: contract_months
WITH marked AS (
    SELECT *, lag(lease_status) OVER months = lease_status
              AND date_diff('month', lag(period_end) OVER months, period_end) = 1 AS continues
    FROM contract_months WINDOW months AS (PARTITION BY source_key, contract_id ORDER BY period_end)
), dated AS (
    SELECT *, max(if(continues, NULL, period_end)) OVER (PARTITION BY source_key, contract_id ORDER BY period_end)
                  AS first_period_end
    FROM marked
)
SELECT source_key, contract_id, first_period_end, max(period_end) AS last_period_end, lease_status,
       count(*)::INTEGER AS month_count, max(period_end) = (SELECT max(period_end) FROM leases) AS is_current
FROM dated GROUP BY source_key, contract_id, first_period_end, lease_status
