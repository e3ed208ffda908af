-- uses: billing_lines
SELECT * FROM billing_lines WHERE period_end = DATE '2024-02-29'
