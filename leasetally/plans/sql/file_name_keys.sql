SELECT file_path, split_part(split_part(file_path, '/', -1), '.', 1) AS name_key FROM workbooks
