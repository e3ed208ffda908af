SELECT type_code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY type_code ORDER BY changed_at) AS valid_to,
       change_id, invoice_description, price
FROM (
    SELECT * FROM price_changes WHERE type_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type_code, changed_at ORDER BY change_id DESC) = 1
)
