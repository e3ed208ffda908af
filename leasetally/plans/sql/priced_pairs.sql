-- uses: paired_months
SELECT m.*, invoice_description, price FROM paired_months m LEFT JOIN prices USING (type_code)
