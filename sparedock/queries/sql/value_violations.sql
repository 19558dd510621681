SELECT delivery, file_path, line_no, table_name, column_name, violation, value FROM cells WHERE violation IS NOT NULL
