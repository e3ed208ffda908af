-- uses: invoice_summary
SELECT coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(price), 0)::DECIMAL(28,2) AS price,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS total,
       coalesce(sum(lm_quantity), 0)::BIGINT AS lm_quantity,
       coalesce(sum(lm_price), 0)::DECIMAL(28,2) AS lm_price,
       coalesce(sum(lm_total), 0)::DECIMAL(28,2) AS lm_total,
       coalesce(sum(quantity_vs_lm), 0)::BIGINT AS quantity_vs_lm,
       coalesce(sum(price_vs_lm), 0)::DECIMAL(28,2) AS price_vs_lm,
       coalesce(sum(total_vs_lm), 0)::DECIMAL(28,2) AS total_vs_lm
FROM invoice_summary
