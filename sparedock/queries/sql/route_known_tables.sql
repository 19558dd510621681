SELECT table_name, table_name IN (SELECT table_name FROM catalog_columns) AS known, file_count, record_count,
    if(table_name IN (SELECT table_name FROM catalog_columns), NULL, names) AS skipped_names
FROM (
    SELECT table_name, count(DISTINCT file) AS file_count, count(*) FILTER (is_record) AS record_count,
        string_agg(DISTINCT file.name, ',' ORDER BY file.name) AS names
    FROM data_lines
    GROUP BY table_name
)
