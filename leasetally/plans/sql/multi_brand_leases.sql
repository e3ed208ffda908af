-- uses: brand_split
SELECT * FROM brand_split
WHERE source_key IN (SELECT source_key FROM split_rules GROUP BY source_key HAVING count(*) FILTER (NOT negate) > 1)
