-- uses: invoice_upload
SELECT external_id, customer, count(*) OVER (PARTITION BY external_id) AS customer_count, count(*) AS line_count,
       sum(quantity * price)::DECIMAL(28,2) AS amount
FROM invoice_upload GROUP BY external_id, customer QUALIFY customer_count > 1
