-- uses: detail_rows, detail_grand_total
SELECT *, false AS is_total FROM detail_rows
UNION ALL BY NAME
SELECT *, true AS is_total FROM detail_grand_total
