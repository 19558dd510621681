SELECT delivery, file_path, table_name, file_path[-4:]::INT AS file_no, count(*) AS line_count,
    count(*) FILTER (is_record) AS record_count
FROM data_lines
GROUP BY ALL
