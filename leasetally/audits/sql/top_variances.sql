-- uses: detail_rows
WITH codes AS (
    SELECT customer, type_code, sum(total)::DECIMAL(28,4) AS total, sum(lm_total)::DECIMAL(28,4) AS lm_total,
           sum(total_vs_lm)::DECIMAL(28,4) AS total_vs_lm
    FROM detail_rows WHERE customer IS NOT NULL GROUP BY customer, type_code
)
SELECT customer, (row_number() OVER (PARTITION BY customer ORDER BY abs(total_vs_lm) DESC, type_code))::INTEGER
           AS place,
       type_code, total, lm_total, total_vs_lm
FROM codes WHERE total_vs_lm <> 0 QUALIFY place <= 3
