SELECT * FROM prior_detail WHERE type_code IS NOT NULL
