SELECT type_code, quantity, price FROM prior_detail WHERE period_end = DATE '2024-01-31'
