SELECT supplier_id, table_name,
    if(table_name = 't400' OR supplier_id = (SELECT min(supplier_id) FROM plan), 2, 1) AS run_no, count(*) AS row_count
FROM loaded
WHERE job = 'refresh'
GROUP BY supplier_id, table_name
