-- uses: extra_item_lines, priced_lines
WITH counted AS (
    SELECT period_end, customer, count(*) AS charge_count,
           count(*) FILTER (NOT EXISTS (FROM prices p WHERE p.type_code = l.type_code)) AS unpriced_count
    FROM extra_item_lines l GROUP BY period_end, customer
), amounts AS (
    SELECT period_end, customer, sum(greatest(total, 0))::DECIMAL(28,4) AS charged,
           sum(least(total, 0))::DECIMAL(28,4) AS credited
    FROM priced_lines WHERE origin = 'extra' GROUP BY ALL
)
SELECT * FROM counted JOIN amounts USING (period_end, customer)
