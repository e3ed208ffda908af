-- uses: coded_leases
WITH spans AS (
    SELECT customer,
           CASE WHEN expiry_date IS NULL THEN 'open-ended' WHEN expiry_date <= period_end THEN 'expired'
                ELSE year(expiry_date) || '-Q' || quarter(expiry_date) END AS span,
           count(*) AS lease_rows, coalesce(sum(fee), 0)::DECIMAL(28,4) AS monthly_fees
    FROM coded_leases LEFT JOIN (SELECT type_code, sum(price) AS fee FROM prices GROUP BY ALL) USING (type_code)
    WHERE type_code IS NOT NULL AND period_end = (SELECT max(period_end) FROM leases)
    GROUP BY ALL
)
SELECT *, (sum(monthly_fees) OVER (PARTITION BY customer)
           - sum(monthly_fees) OVER (PARTITION BY customer ORDER BY span <> 'expired', span))::DECIMAL(28,4)
              AS fees_remaining
FROM spans
