-- uses: lease_count_lines
SELECT * EXCLUDE (line_type, type_code) FROM lease_count_lines
