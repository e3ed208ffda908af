-- uses: line_variances
SELECT billing_date, customer, line_type, type_code, invoice_description, quantity, price, total,
       lm_quantity, lm_price, lm_total, quantity_vs_lm, price_vs_lm, total_vs_lm
FROM line_variances
