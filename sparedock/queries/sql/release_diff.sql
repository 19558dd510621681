WITH newest AS (
    SELECT table_name, key_text, arg_max(v, age) AS new
    FROM valid_rows
    WHERE supplier_id IS NOT NULL AND table_name IN ('t042', 't200', 't203', 't400')
    GROUP BY ALL
)
SELECT table_name, key_text, if(new IS NULL, 'removed', 'added') AS change, NULL::VARCHAR AS changed_columns
FROM newest FULL JOIN stored_rows USING (table_name, key_text)
WHERE new IS NULL OR v IS NULL
UNION ALL
SELECT table_name, key_text, 'changed', string_agg(column_name, ',' ORDER BY ordinal)
FROM newest JOIN stored_rows USING (table_name, key_text) JOIN target_columns USING (table_name)
WHERE NOT ends_with(column_name, '_raw') AND new[column_name] IS DISTINCT FROM v[column_name]
GROUP BY ALL
