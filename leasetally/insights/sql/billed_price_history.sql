WITH months AS (
    SELECT type_code, period_end, max(price) AS new_price
    FROM prior_detail WHERE type_code IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT m.type_code, m.period_end, e.period_end AS previous_period_end, e.new_price AS old_price, m.new_price,
       (m.new_price - e.new_price)::DOUBLE / e.new_price::DOUBLE AS change_share
FROM months m ASOF JOIN months e ON e.type_code = m.type_code AND m.period_end > e.period_end
WHERE m.new_price <> e.new_price
