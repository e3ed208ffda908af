-- uses: month_lines, last_month_lines, detail_rows
SELECT d.type_code, coalesce(l.n, 0) AS current_lines, coalesce(m.n, 0) AS prior_rows,
       coalesce(p.n, 0) AS price_rows, d.n AS detail_rows,
       (d.quantity - coalesce(l.quantity, 0))::BIGINT AS excess_quantity,
       (d.lm_quantity - coalesce(m.lm_quantity, 0))::BIGINT AS excess_lm_quantity
FROM (SELECT type_code, count(*) AS n, sum(quantity) AS quantity, sum(lm_quantity) AS lm_quantity
      FROM detail_rows GROUP BY ALL) d
LEFT JOIN (SELECT type_code, count(*) AS n, sum(quantity) AS quantity FROM month_lines GROUP BY ALL) l
    USING (type_code)
LEFT JOIN (SELECT type_code, count(*) AS n, sum(lm_quantity) AS lm_quantity FROM last_month_lines GROUP BY ALL) m
    USING (type_code)
LEFT JOIN (SELECT type_code, count(*) AS n FROM prices GROUP BY ALL) p USING (type_code)
WHERE greatest(l.n, m.n, p.n) > 1
