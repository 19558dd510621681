SELECT delivery, file_path, table_name, count(*) FILTER (is_record) AS record_count, count(is_row) AS accepted,
    count(is_reject) AS rejected, record_count - accepted - rejected AS repeated
FROM data_lines
LEFT JOIN (SELECT file, line_no, true AS is_reject FROM matched WHERE raw IS NULL) USING (file, line_no)
LEFT JOIN (SELECT file, line_no, true AS is_row FROM delivered_rows) USING (file, line_no)
WHERE known
GROUP BY delivery, file_path, table_name
