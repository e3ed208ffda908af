-- uses: last_month_sheet
SELECT type_code, quantity AS lm_quantity, coalesce(price, 0) AS lm_price
FROM last_month_sheet WHERE type_code IS NOT NULL AND quantity > 0
