SELECT delivery, file_path, line_no, table_name,
    if(table_name IN ('t030', 't042', 't120', 't210', 't232', 't320', 't400'), 'too_short', 'wrong_length') AS reason,
    length(line)::INT AS line_length, line
FROM matched
WHERE raw IS NULL
