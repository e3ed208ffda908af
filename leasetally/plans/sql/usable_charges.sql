SELECT * FROM extra_items
WHERE source_key IS NOT NULL AND description IS NOT NULL
  AND regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]{1,9}(\.[0-9]+)?')
