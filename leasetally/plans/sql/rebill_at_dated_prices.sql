-- uses: billing_lines
WITH quantities AS (
    SELECT period_end, type_code, sum(quantity)::BIGINT AS quantity FROM billing_lines GROUP BY ALL
), dated AS (
    SELECT q.*, if(c.change_id IS NULL, m.price, c.price) AS price,
           CASE WHEN c.change_id IS NOT NULL THEN 'change' WHEN m.type_code IS NOT NULL THEN 'matrix'
                ELSE 'none' END AS price_source,
           c.change_id
    FROM quantities q
    LEFT JOIN price_changes c ON c.type_code = q.type_code AND c.changed_at::DATE <= q.period_end
    LEFT JOIN (SELECT type_code, max(price) AS price FROM prices GROUP BY ALL) m ON m.type_code = q.type_code
    QUALIFY row_number() OVER (PARTITION BY q.period_end, q.type_code ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, (quantity * coalesce(price, 0))::DECIMAL(28,4) AS total FROM dated
