-- uses: invoice_summary
SELECT customer, invoice_description, quantity, price FROM invoice_summary
