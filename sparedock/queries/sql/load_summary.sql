WITH files AS (
    SELECT supplier_id, table_name, file_path, coalesce(n, 0) AS n
    FROM (
        SELECT DISTINCT supplier_id, table_name, file_path, file FROM data_lines JOIN plan USING (delivery) WHERE known
    )
    LEFT JOIN (SELECT file, count(*) AS n FROM loaded WHERE job = 'refresh' GROUP BY file) USING (file)
)
SELECT 'file' AS scope, supplier_id, table_name, file_path, n AS rows_loaded FROM files
UNION ALL
SELECT 'table', supplier_id, table_name, '', sum(n)::BIGINT FROM files GROUP BY ALL
UNION ALL
SELECT 'supplier', supplier_id, '', '', coalesce(sum(n), 0)::BIGINT
FROM plan LEFT JOIN files USING (supplier_id) GROUP BY ALL
UNION ALL
SELECT 'total', '', '', '', coalesce(sum(n), 0)::BIGINT FROM files
