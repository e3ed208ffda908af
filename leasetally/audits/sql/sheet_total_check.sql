WITH sheet_rows AS (
    SELECT period_end, type_code IS NOT NULL AS is_line, coalesce(total, 0) AS total,
           coalesce(quantity * price, 0) AS product
    FROM prior_detail
)
SELECT period_end, count(*) FILTER (is_line) AS line_count,
       count(*) FILTER (is_line AND abs(total - product) >= 0.005) AS stale_lines,
       sum(if(is_line, total, 0))::DECIMAL(28,4) AS stored_total,
       sum(if(is_line, product, 0))::DECIMAL(28,4) AS recomputed_total,
       (sum(total) FILTER (NOT is_line))::DECIMAL(28,4) AS stated_total,
       (stated_total - recomputed_total)::DECIMAL(28,4) AS stated_gap
FROM sheet_rows GROUP BY period_end
