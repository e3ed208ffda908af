-- uses: reviewed_detail
SELECT * REPLACE (round_even(price, 2)::DECIMAL(28,2) AS price,
                  round_even(total, 2)::DECIMAL(28,2) AS total,
                  round_even(lm_price, 2)::DECIMAL(28,2) AS lm_price,
                  round_even(lm_total, 2)::DECIMAL(28,2) AS lm_total,
                  round_even(price_vs_lm, 2)::DECIMAL(28,2) AS price_vs_lm,
                  round_even(total_vs_lm, 2)::DECIMAL(28,2) AS total_vs_lm)
FROM reviewed_detail
