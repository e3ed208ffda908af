-- uses: billing_lines
SELECT period_end, origin, customer, line_type, type_code, invoice_description, quantity,
       coalesce(p.price, 0) AS price, (quantity * coalesce(p.price, 0))::DECIMAL(28,4) AS total
FROM billing_lines LEFT JOIN prices p USING (type_code)
