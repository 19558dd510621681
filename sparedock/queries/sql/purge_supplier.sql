SELECT table_name, row_text FROM staying WHERE job = 'reload'
