-- uses: invoice_summary
SELECT * FROM invoice_summary ORDER BY customer, invoice_description
