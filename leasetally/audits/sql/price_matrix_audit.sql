-- uses: billing_lines
WITH codes AS (
    SELECT type_code, count(*) AS price_rows, count(DISTINCT [invoice_description, price::VARCHAR]) AS variants,
           count(price) AS priced, count(invoice_description) AS described
    FROM prices WHERE type_code IS NOT NULL GROUP BY ALL
)
SELECT type_code, 'repeated' AS problem, price_rows FROM codes WHERE price_rows > 1 AND variants = 1
UNION ALL SELECT type_code, 'conflicting', price_rows FROM codes WHERE variants > 1
UNION ALL SELECT type_code, 'no_price', price_rows FROM codes WHERE priced < price_rows
UNION ALL SELECT type_code, 'no_description', price_rows FROM codes WHERE described < price_rows
UNION ALL SELECT type_code, 'unused', price_rows FROM codes ANTI JOIN billing_lines USING (type_code)
