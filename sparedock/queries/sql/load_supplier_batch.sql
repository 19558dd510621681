SELECT table_name, row_text FROM staying WHERE job = 'batch'
UNION ALL
SELECT table_name, row_text FROM loaded WHERE job = 'batch'
