-- uses: detail_rows, month_corrections
SELECT *, false AS corrected FROM detail_rows ANTI JOIN month_corrections USING (type_code)
UNION ALL
SELECT period_end, customer, line_type, type_code, invoice_description,
       quantity, price, (quantity * price)::DECIMAL(28,4),
       lm_quantity, lm_price, (lm_quantity * lm_price)::DECIMAL(28,4),
       quantity - lm_quantity, price::DECIMAL(27,4) - lm_price,
       (quantity * price - lm_quantity * lm_price)::DECIMAL(28,4), true
FROM month_corrections WHERE type_code NOT IN (SELECT type_code FROM month_corrections WHERE remove)
