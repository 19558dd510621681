WITH offered AS (
    SELECT *, is_loaded IS NULL AS is_held
    FROM delivered_rows
    LEFT JOIN (SELECT DISTINCT file, true AS is_loaded FROM loaded WHERE job = 'refresh') USING (file)
    WHERE supplier_id IS NOT NULL
)
SELECT delivery, file_path, line_no, table_name,
    CASE WHEN NOT is_valid THEN 'invalid'
        WHEN key_text IS NULL OR row_number() OVER turns = 1 THEN 'inserted'
        WHEN offered.row_text = first_value(offered.row_text) OVER turns THEN 'duplicate' ELSE 'conflict' END AS action,
    if(is_valid, offered.row_text, NULL) AS row_text
FROM offered
WINDOW turns AS (PARTITION BY table_name, key_text, is_valid ORDER BY is_held, supplier_id, file, line_no)
QUALIFY is_held
