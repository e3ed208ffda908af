-- uses: unmapped_customers, filled_charges, usable_charges, billing_lines
WITH codes AS (
    SELECT period_end, sum(abs(quantity)) AS units,
           (SELECT CASE WHEN count(*) = 0 THEN 'unlisted_code' WHEN count(price) = 0 THEN 'code_without_price'
                        WHEN count(*) > 1 THEN 'code_listed_twice' END
            FROM prices p WHERE p.type_code = l.type_code) AS problem
    FROM billing_lines l GROUP BY period_end, type_code
)
SELECT period_end, problem, count(*) AS cases, sum(units)::BIGINT AS units
FROM (
    SELECT period_end, problem, units FROM codes WHERE problem IS NOT NULL
    UNION ALL
    SELECT period_end, 'unmapped_' || origin || '_key', affected_rows FROM unmapped_customers
    UNION ALL
    SELECT period_end,
           CASE WHEN source_key IS NULL THEN 'extra_no_key' WHEN description IS NULL THEN 'extra_no_description'
                WHEN quantity IS NULL THEN 'extra_no_quantity' ELSE 'extra_bad_quantity' END,
           NULL
    FROM filled_charges ANTI JOIN usable_charges USING (item_id)
)
GROUP BY period_end, problem
