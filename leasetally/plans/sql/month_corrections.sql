SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(price, 0) AS price,
                  coalesce(lm_quantity, 0) AS lm_quantity, coalesce(lm_price, 0) AS lm_price)
FROM corrections WHERE period_end = DATE '2024-02-29' AND type_code IS NOT NULL
