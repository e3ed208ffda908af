WITH RECURSIVE links AS (
    SELECT a.source_key AS one, b.source_key AS other FROM customer_map a JOIN customer_map b USING (customer)
    UNION SELECT source_key, target_key FROM split_rules
    UNION SELECT target_key, source_key FROM split_rules
), reached AS (
    SELECT source_key, source_key AS member
    FROM (SELECT source_key FROM customer_map UNION SELECT source_key FROM leases UNION SELECT one FROM links)
    WHERE source_key IS NOT NULL
    UNION
    SELECT source_key, other FROM reached JOIN links ON one = member WHERE other IS NOT NULL
)
SELECT r.source_key, min(member) AS family_key, count(*) AS key_count,
       coalesce(sum(l.n), 0)::BIGINT AS family_lease_rows
FROM reached r
LEFT JOIN (SELECT source_key, count(*) AS n FROM leases GROUP BY ALL) l ON l.source_key = r.member
GROUP BY r.source_key
