-- uses: rounded_detail
-- Means are taken in whole cents, where a float holds an exact half.
SELECT customer, invoice_description,
       sum(quantity)::BIGINT AS quantity,
       (round_even(sum(price * 100)::BIGINT / count(*), 0)::BIGINT * 0.01)::DECIMAL(28,2) AS price,
       sum(total)::DECIMAL(28,2) AS total,
       sum(lm_quantity)::BIGINT AS lm_quantity,
       (round_even(sum(lm_price * 100)::BIGINT / count(*), 0)::BIGINT * 0.01)::DECIMAL(28,2) AS lm_price,
       sum(lm_total)::DECIMAL(28,2) AS lm_total,
       sum(quantity_vs_lm)::BIGINT AS quantity_vs_lm,
       sum(price_vs_lm)::DECIMAL(28,2) AS price_vs_lm,
       sum(total_vs_lm)::DECIMAL(28,2) AS total_vs_lm
FROM rounded_detail WHERE customer IS NOT NULL AND invoice_description IS NOT NULL
GROUP BY customer, invoice_description
