-- uses: rounded_detail, invoice_upload
WITH details AS (
    SELECT customer, sum(total)::DECIMAL(28,2) AS detail_total,
           sum(if(invoice_description IS NULL, total, 0))::DECIMAL(28,2) AS undescribed_total
    FROM rounded_detail WHERE customer IS NOT NULL GROUP BY customer
)
SELECT d.*, (detail_total - undescribed_total)::DECIMAL(28,2) AS summary_total,
       coalesce(u.amount, 0)::DECIMAL(28,2) AS upload_total, (upload_total - summary_total)::DECIMAL(28,2) AS gap
FROM details d
LEFT JOIN (SELECT customer, sum(quantity * price) AS amount FROM invoice_upload GROUP BY ALL) u USING (customer)
