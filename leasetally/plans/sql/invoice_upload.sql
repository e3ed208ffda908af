-- uses: invoice_lines
SELECT * FROM invoice_lines WHERE quantity <> 0
