-- uses: detail_rows
SELECT * FROM detail_rows ORDER BY type_code, invoice_description NULLS LAST
