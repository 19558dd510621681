SELECT table_name, row_text FROM staying WHERE job = 'refresh'
UNION ALL
SELECT table_name, row_text FROM loaded WHERE job = 'refresh'
