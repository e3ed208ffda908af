-- uses: usable_charges, customer_directory
SELECT item_id, period_end, coalesce(d.customer, source_key) AS customer, d.customer IS NOT NULL AS mapped,
       description AS line_type, coalesce(d.customer, source_key) || '_' || description AS type_code,
       split_part(trim(quantity, ' '), '.', 1)::BIGINT AS quantity
FROM usable_charges LEFT JOIN customer_directory d USING (source_key)
