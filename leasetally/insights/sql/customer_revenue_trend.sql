-- uses: monthly_revenue
SELECT m.customer, m.period_end, m.revenue,
       (sum(e.revenue) FILTER (year(e.period_end) = year(m.period_end)))::DECIMAL(28,4) AS year_to_date,
       (sum(e.revenue) FILTER (date_diff('month', e.period_end, m.period_end) < 12))::DECIMAL(28,4) AS trailing_year,
       max(e.revenue) FILTER (date_diff('month', e.period_end, m.period_end) = 12) AS year_ago
FROM monthly_revenue m JOIN monthly_revenue e ON e.customer = m.customer AND e.period_end <= m.period_end
GROUP BY m.customer, m.period_end, m.revenue
