-- uses: contract_months
WITH earlier AS (
    SELECT * REPLACE (last_day(period_end + 1) AS period_end) FROM contract_months
), compared AS (
    SELECT period_end, source_key FROM earlier INTERSECT SELECT period_end, source_key FROM contract_months
), steps AS (
    SELECT period_end, source_key, contract_id, e.lease_status AS old_status, c.lease_status AS new_status
    FROM earlier e FULL JOIN contract_months c USING (period_end, source_key, contract_id)
)
SELECT * FROM steps SEMI JOIN compared USING (period_end, source_key)
