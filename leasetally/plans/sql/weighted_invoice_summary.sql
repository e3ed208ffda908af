-- uses: reviewed_detail
WITH sums AS (
    SELECT customer, invoice_description, sum(quantity)::BIGINT AS quantity, sum(total)::DECIMAL(28,4) AS total,
           sum(lm_quantity)::BIGINT AS lm_quantity, sum(lm_total)::DECIMAL(28,4) AS lm_total
    FROM reviewed_detail WHERE customer IS NOT NULL AND invoice_description <> 'Not Billed'
    GROUP BY customer, invoice_description
)
SELECT customer, invoice_description, quantity,
       (round_even((total * 10000)::BIGINT / nullif(quantity * 100, 0), 0)::BIGINT * 0.01)::DECIMAL(28,2) AS price,
       total, lm_quantity,
       (round_even((lm_total * 10000)::BIGINT / nullif(lm_quantity * 100, 0), 0)::BIGINT * 0.01)::DECIMAL(28,2)
           AS lm_price,
       lm_total, (price - lm_price)::DECIMAL(28,2) AS price_vs_lm
FROM sums
