SELECT 'delivery' AS scope, delivery, count(DISTINCT table_name) AS table_count, count(DISTINCT file) AS file_count
FROM (SELECT DISTINCT delivery FROM delivery_lines) LEFT JOIN data_lines USING (delivery)
GROUP BY ALL
UNION ALL
SELECT 'total', '', count(DISTINCT table_name), count(DISTINCT file) FROM data_lines
