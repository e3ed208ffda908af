WITH spellings AS (
    SELECT field_name, spelling, count(*) AS row_count, count(DISTINCT source_key) AS client_count
    FROM (
        SELECT 'lease_status' AS field_name, lease_status AS spelling, source_key FROM leases
        UNION ALL SELECT 'region', region, source_key FROM leases
        UNION ALL SELECT 'description', description, source_key FROM extra_items
    )
    WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT field_name, spelling,
       first(spelling) OVER (
           PARTITION BY field_name,
                        translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY row_count DESC, spelling) AS usual_spelling,
       row_count, client_count
FROM spellings QUALIFY spelling <> usual_spelling
