-- uses: priced_lines, repriced_lines
SELECT * FROM priced_lines WHERE period_end <> DATE '2024-04-30'
UNION ALL
SELECT * FROM repriced_lines WHERE period_end = DATE '2024-04-30'
