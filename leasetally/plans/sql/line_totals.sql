-- uses: zero_filled_pairs
SELECT *, (quantity * price)::DECIMAL(28,4) AS total, (lm_quantity * lm_price)::DECIMAL(28,4) AS lm_total
FROM zero_filled_pairs
