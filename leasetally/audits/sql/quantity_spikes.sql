WITH months AS (
    SELECT type_code, period_end, sum(coalesce(quantity, 0))::BIGINT AS quantity FROM prior_detail GROUP BY ALL
)
SELECT m.type_code, m.period_end, b.quantity AS previous_quantity, m.quantity, a.quantity AS next_quantity,
       m.quantity - greatest(b.quantity, a.quantity) AS excess
FROM months m
JOIN months b ON b.type_code = m.type_code AND date_diff('month', b.period_end, m.period_end) = 1
JOIN months a ON a.type_code = m.type_code AND date_diff('month', m.period_end, a.period_end) = 1
WHERE b.quantity > 0 AND a.quantity > 0 AND m.quantity >= 2 * greatest(b.quantity, a.quantity) AND excess >= 10
