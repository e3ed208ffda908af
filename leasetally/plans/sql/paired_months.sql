-- uses: month_lines, last_month_lines
SELECT type_code, period_end AS billing_date, customer, line_type, quantity, lm_quantity, lm_price
FROM month_lines FULL JOIN last_month_lines USING (type_code)
