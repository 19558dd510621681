SELECT list_min(owners) AS supplier_id, table_name, count(*) AS rows_deleted, 1 AS tables_touched
FROM stored_rows WHERE owners <> [] GROUP BY ALL
UNION ALL
SELECT supplier_id, 'total', count(table_name), count(DISTINCT table_name)::INT
FROM plan LEFT JOIN stored_rows ON supplier_id = list_min(owners) GROUP BY ALL
