-- uses: priced_lines, repriced_lines
SELECT period_end, customer, old_total, new_total, (new_total - old_total)::DECIMAL(28,4) AS total_change,
       total_change::DOUBLE / nullif(old_total, 0)::DOUBLE AS change_share
FROM (SELECT period_end, customer, sum(total)::DECIMAL(28,4) AS old_total FROM priced_lines GROUP BY ALL)
JOIN (SELECT period_end, customer, sum(total)::DECIMAL(28,4) AS new_total FROM repriced_lines GROUP BY ALL)
USING (period_end, customer)
