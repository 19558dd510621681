SELECT delivery, table_name, key_text, count(*) AS copies, count(DISTINCT file_path) AS file_count,
    count(taken) > 0 AS is_stored
FROM valid_rows LEFT JOIN (SELECT table_name, key_text, true AS taken FROM stored_rows) USING (table_name, key_text)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING copies > 1 OR is_stored
