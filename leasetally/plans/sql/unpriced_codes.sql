-- uses: billing_lines
SELECT customer, type_code, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       min(period_end) AS first_period_end, max(period_end) AS last_period_end
FROM billing_lines ANTI JOIN prices USING (type_code)
GROUP BY ALL
