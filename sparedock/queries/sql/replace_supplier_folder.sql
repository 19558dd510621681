SELECT table_name, row_text FROM staying WHERE job = 'reload'
UNION ALL
SELECT table_name, row_text FROM loaded WHERE job = 'reload'
