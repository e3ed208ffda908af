-- uses: priced_lines
SELECT period_end, customer, count(*) AS line_count, count(*) FILTER (corrected) AS corrected_lines,
       sum(total)::DECIMAL(28,4) AS total
FROM (
    SELECT period_end, customer, total, false AS corrected
    FROM priced_lines ANTI JOIN corrections USING (period_end, type_code)
    UNION ALL
    SELECT period_end, customer, coalesce(quantity * price, 0), true
    FROM corrections ANTI JOIN (FROM corrections WHERE remove) USING (period_end, type_code)
    WHERE type_code IS NOT NULL
)
WHERE customer IS NOT NULL GROUP BY period_end, customer
