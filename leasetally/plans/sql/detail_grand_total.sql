-- uses: detail_rows
SELECT coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(total), 0)::DECIMAL(28,4) AS total,
       coalesce(sum(lm_quantity), 0)::BIGINT AS lm_quantity,
       coalesce(sum(lm_total), 0)::DECIMAL(28,4) AS lm_total,
       coalesce(sum(quantity_vs_lm), 0)::BIGINT AS quantity_vs_lm,
       coalesce(sum(total_vs_lm), 0)::DECIMAL(28,4) AS total_vs_lm
FROM detail_rows
