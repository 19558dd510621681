SELECT delivery, file_path, line_no, table_name, string_agg(
    coalesce(value.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r'), ''),
    chr(9) ORDER BY ordinal
) AS staged
FROM cell_texts
GROUP BY ALL
