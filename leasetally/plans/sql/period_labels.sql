SELECT DISTINCT period_end, source_key,
       strftime(period_end, '%m/%d/%Y') AS invoice_date, strftime(period_end, '%m_%Y') AS file_label,
       strftime(period_end, '%y%m') AS id_label, strftime(period_end, '%m%y') AS upload_label
FROM leases
