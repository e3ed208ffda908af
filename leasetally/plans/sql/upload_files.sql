-- uses: invoice_upload
SELECT *, '0224_invoice_upload.csv' AS file_name FROM invoice_upload
