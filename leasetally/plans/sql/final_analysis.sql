-- uses: invoice_summary, summary_grand_total
SELECT *, false AS is_total FROM invoice_summary
UNION ALL BY NAME
SELECT *, true AS is_total FROM summary_grand_total
