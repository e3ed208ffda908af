-- uses: monthly_revenue
WITH active AS (
    SELECT *, min(period_end) OVER (PARTITION BY customer) AS cohort FROM monthly_revenue WHERE revenue > 0
), cohorts AS (
    SELECT cohort, count(*) AS cohort_size, sum(revenue) AS first_revenue
    FROM active WHERE period_end = cohort GROUP BY cohort
), ages AS (
    SELECT *, unnest(range(date_diff('month', cohort, (SELECT max(period_end) FROM prior_detail)) + 1)) AS age
    FROM cohorts
)
SELECT g.cohort, g.age::INTEGER AS age, cohort_size, count(a.customer) AS active_customers,
       coalesce(sum(a.revenue), 0)::DECIMAL(28,4) AS revenue,
       coalesce(sum(a.revenue), 0)::DOUBLE / first_revenue::DOUBLE AS revenue_retention
FROM ages g LEFT JOIN active a ON a.cohort = g.cohort AND date_diff('month', a.cohort, a.period_end) = g.age
GROUP BY g.cohort, g.age, cohort_size, first_revenue
