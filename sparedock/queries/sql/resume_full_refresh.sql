SELECT supplier_id, table_name, if(supplier_id < '0042', 1, 2) AS run_no, count(*) AS row_count
FROM loaded
WHERE job = 'refresh'
GROUP BY ALL
