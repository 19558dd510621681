SELECT table_name, row_text, 0 AS run_no FROM staying WHERE job = 'batch'
UNION ALL
SELECT table_name, row_text, if(supplier_id < '0042', 1, 2) FROM loaded WHERE job = 'batch'
