-- uses: brand_split, usable_charges, customer_directory
SELECT period_end, origin, source_key, count(*) AS affected_rows
FROM (
    SELECT period_end, 'lease' AS origin, brand_key AS source_key FROM brand_split
    UNION ALL
    SELECT period_end, 'extra', source_key FROM usable_charges
) ANTI JOIN customer_directory USING (source_key)
GROUP BY ALL
