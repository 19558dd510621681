SELECT v['artnr_dlnr_khernr_refnr_sort'] AS row_key, row_text, delivery, file_path, line_no
FROM (FROM stored_rows UNION ALL BY NAME FROM delivered_rows)
WHERE table_name = 't203'
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY file NULLS FIRST, line_no) = 1
