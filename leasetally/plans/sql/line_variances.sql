-- uses: line_totals
SELECT *, quantity - lm_quantity AS quantity_vs_lm, price::DECIMAL(27,4) - lm_price AS price_vs_lm,
       (total - lm_total)::DECIMAL(28,4) AS total_vs_lm
FROM line_totals
