-- uses: month_corrections, detail_rows, reviewed_detail
SELECT type_code,
       CASE WHEN b.n > 0 AND a.n > 0 THEN 'replaced' WHEN a.n > 0 THEN 'added' WHEN b.n > 0 THEN 'removed'
            ELSE 'no_effect' END AS edit_kind,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       coalesce(b.total, 0)::DECIMAL(28,4) AS total_before, coalesce(a.total, 0)::DECIMAL(28,4) AS total_after,
       (total_after - total_before)::DECIMAL(28,4) AS total_change
FROM (SELECT DISTINCT type_code FROM month_corrections)
LEFT JOIN (SELECT type_code, count(*) AS n, sum(total) AS total FROM detail_rows GROUP BY ALL) b USING (type_code)
LEFT JOIN (SELECT type_code, count(*) AS n, sum(total) AS total FROM reviewed_detail GROUP BY ALL) a
    USING (type_code)
