-- uses: lease_count_lines
SELECT * FROM lease_count_lines WHERE brand_key IN (SELECT source_key FROM regional_clients)
