-- uses: customer_directory
SELECT item_id, source_key, coalesce(d.customer, source_key) AS customer, d.customer IS NOT NULL AS mapped
FROM extra_items LEFT JOIN customer_directory d USING (source_key)
