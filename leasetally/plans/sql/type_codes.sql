-- uses: billing_lines
SELECT DISTINCT customer, line_type, type_code FROM billing_lines
