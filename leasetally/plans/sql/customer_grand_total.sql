-- uses: summary_grand_total
SELECT total, lm_total, total_vs_lm FROM summary_grand_total
