SELECT delivery, file_path, line_no, table_name, value AS row_key
FROM cell_texts
WHERE is_key AND table_name IN ('t210', 't211', 't232', 't400')
