-- uses: final_analysis
SELECT DATE '2024-02-29' AS period_end, * FROM final_analysis
