-- uses: billing_lines
SELECT DISTINCT period_end, customer,
       strftime(period_end, '%y%m') || replace(left(customer, 5), ' ', '_') AS external_id
FROM billing_lines
