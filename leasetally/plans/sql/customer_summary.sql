-- uses: final_analysis
SELECT customer, sum(total)::DECIMAL(28,2) AS total, sum(lm_total)::DECIMAL(28,2) AS lm_total,
       sum(total_vs_lm)::DECIMAL(28,2) AS total_vs_lm, is_total
FROM final_analysis GROUP BY customer, is_total
