-- uses: monthly_revenue
WITH years AS (
    SELECT year(period_end)::INTEGER AS billing_year, customer, sum(revenue)::DECIMAL(28,4) AS revenue
    FROM monthly_revenue GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS place, (sum(revenue) OVER ranking)::DECIMAL(28,4) AS running_revenue,
       running_revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY billing_year))::DOUBLE AS running_share
FROM years WHERE revenue > 0
WINDOW ranking AS (PARTITION BY billing_year ORDER BY revenue DESC, customer)
