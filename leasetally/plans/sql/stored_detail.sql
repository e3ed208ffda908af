-- uses: detail_rows
SELECT DATE '2024-02-29' AS period_end, * FROM detail_rows
