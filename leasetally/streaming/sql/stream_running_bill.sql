-- uses: lease_count_lines, priced_lines
WITH counted AS (
    SELECT period_end, customer, sum(quantity)::BIGINT AS lease_count,
           sum(if(EXISTS (FROM prices p WHERE p.type_code = l.type_code), 0, quantity))::BIGINT AS unpriced_count
    FROM lease_count_lines l GROUP BY period_end, customer
), charged AS (
    SELECT period_end, customer, sum(total)::DECIMAL(28,4) AS amount
    FROM priced_lines WHERE origin = 'lease' GROUP BY ALL
)
SELECT * FROM counted JOIN charged USING (period_end, customer)
