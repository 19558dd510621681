SELECT delivery, file_path, line_no, t['ersatznr_artnr_dlnr'] AS row_key, t['artnr'] AS artnr, t['dlnr'] AS dlnr,
    t['sa'] AS sa, t['ersatznr'] AS ersatznr, t['ersatznr_raw'] AS ersatznr_raw, t['sort'] AS sort,
    t['lflag'] AS lflag
FROM delivered_rows
WHERE table_name = 't204'
