SELECT delivery, file_path, line_no, t['artnr_dlnr_lkz_eannr'] AS row_key, t['artnr'] AS artnr, t['dlnr'] AS dlnr,
    t['sa'] AS sa, t['lkz'] AS lkz, t['exclude'] AS exclude, t['eannr'] AS eannr, t['lflag'] AS lflag
FROM delivered_rows
WHERE table_name = 't209'
