SELECT customer, period_end, sum(coalesce(total, 0))::DECIMAL(28,4) AS revenue
FROM prior_detail WHERE type_code IS NOT NULL AND customer IS NOT NULL
GROUP BY ALL
