-- uses: usable_charges
SELECT item_id, lag(item_id) OVER alike AS earlier_item_id,
       (epoch_us(entered_at) - epoch_us(lag(entered_at) OVER alike)) // 1000000 AS gap_seconds,
       period_end, source_key, description, quantity
FROM usable_charges
WINDOW alike AS (PARTITION BY period_end, source_key, description, quantity ORDER BY entered_at, item_id)
QUALIFY entered_at <= lag(entered_at) OVER alike + INTERVAL 86400 SECOND
