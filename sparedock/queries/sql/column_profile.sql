SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ws) = '') AS blank_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM cell_texts, white_space
GROUP BY ALL
