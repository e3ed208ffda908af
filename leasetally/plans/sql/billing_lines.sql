-- uses: lease_count_lines, extra_item_lines
SELECT period_end, 'lease' AS origin, customer, line_type, type_code, quantity FROM lease_count_lines
UNION ALL
SELECT period_end, 'extra', customer, line_type, type_code, quantity FROM extra_item_lines
