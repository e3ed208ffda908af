WITH exports AS (
    SELECT source_key, period_end, max(received_at)::DATE AS received_on, count(*) AS lease_rows
    FROM leases GROUP BY ALL
)
SELECT source_key, period_end, received_on,
       date_trunc('month', received_on + 5)::DATE - 1 AS clock_period_end,
       CASE WHEN clock_period_end < period_end THEN 'early' WHEN clock_period_end = period_end THEN 'on_time'
            ELSE 'late' END AS timing,
       strftime(clock_period_end, '%m/%d/%Y') AS invoice_date, strftime(clock_period_end, '%m_%Y') AS file_label,
       lease_rows
FROM exports
