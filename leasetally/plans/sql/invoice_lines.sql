-- uses: invoice_summary
SELECT '2402' || replace(left(customer, 5), ' ', '_') AS external_id, '02/29/2024' AS invoice_date,
       customer, invoice_description, 'Lease Admin Services' AS memo, quantity, price
FROM invoice_summary
