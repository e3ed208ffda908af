-- uses: invoice_upload
SELECT * FROM invoice_upload
