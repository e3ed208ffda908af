-- uses: month_lines
WITH vanished AS (
    SELECT type_code, min(customer) AS customer, sum(quantity)::BIGINT AS lm_quantity,
           sum(quantity * coalesce(price, 0))::DECIMAL(28,4) AS lm_total
    FROM prior_detail ANTI JOIN month_lines USING (type_code)
    WHERE period_end = DATE '2024-01-31' AND type_code IS NOT NULL AND quantity > 0
    GROUP BY type_code
)
SELECT *, CASE WHEN customer IS NOT NULL THEN customer NOT IN (SELECT customer FROM month_lines) END AS customer_gone
FROM vanished
