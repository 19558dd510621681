SELECT table_name, array_to_string(list_transform(
    string_split(row_text, chr(9)),
    lambda cell, place: if(cell = '' AND NOT (table_name = 't042' AND place = 3), '\N', cell)
), chr(9)) AS line
FROM stored_rows
