WITH codes AS (
    SELECT period_end, customer, type_code, sum(coalesce(quantity, 0))::BIGINT AS units,
           sum(coalesce(quantity * price, 0)) AS amount, max(coalesce(price, 0)) AS rate
    FROM prior_detail WHERE type_code IS NOT NULL AND customer IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (last_day(period_end + 1) AS period_end) FROM codes
)
SELECT period_end, customer,
       coalesce(sum(e.amount), 0)::DECIMAL(28,4) AS opening,
       coalesce(sum(c.amount) FILTER (e.amount IS NULL), 0)::DECIMAL(28,4) AS new_amount,
       coalesce(-sum(e.amount) FILTER (c.amount IS NULL), 0)::DECIMAL(28,4) AS lost_amount,
       coalesce(sum((c.units - e.units) * e.rate), 0)::DECIMAL(28,4) AS quantity_effect,
       (coalesce(sum(c.amount - e.amount), 0) - quantity_effect)::DECIMAL(28,4) AS price_effect,
       coalesce(sum(c.amount), 0)::DECIMAL(28,4) AS closing
FROM codes c FULL JOIN earlier e USING (period_end, customer, type_code)
WHERE period_end IN (SELECT period_end FROM prior_detail) AND period_end > (SELECT min(period_end) FROM prior_detail)
GROUP BY period_end, customer
