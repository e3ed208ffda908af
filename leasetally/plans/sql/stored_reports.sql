-- uses: customer_summary, final_analysis, rounded_detail, reviewed_detail
SELECT 'customer_summary' AS report, customer, total, lm_total, total_vs_lm, is_total FROM customer_summary
UNION ALL
SELECT 'summary', customer, total, lm_total, total_vs_lm, is_total FROM final_analysis
UNION ALL
SELECT 'rounded_detail', customer, total, lm_total, total_vs_lm, false FROM rounded_detail
UNION ALL
SELECT 'rounded_detail', NULL,
       round_even(coalesce(sum(COLUMNS(['total', 'lm_total', 'total_vs_lm'])), 0), 2)::DECIMAL(28,2), true
FROM reviewed_detail
