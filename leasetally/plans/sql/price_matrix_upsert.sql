SELECT type_code, invoice_description, price, change_id,
       if(EXISTS (FROM prices p WHERE p.type_code = c.type_code), 'updated', 'inserted') AS merge_action
FROM price_changes c WHERE type_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY type_code ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT type_code, invoice_description, price, NULL, 'kept'
FROM prices ANTI JOIN price_changes USING (type_code) WHERE type_code IS NOT NULL
