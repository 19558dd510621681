SELECT delivery, file_path, line_no, t['artnr_dlnr_khernr_refnr_sort'] AS row_key, t['artnr'] AS artnr,
    t['dlnr'] AS dlnr, t['sa'] AS sa, t['khernr'] AS khernr, t['lkz'] AS lkz, t['refnr'] AS refnr,
    t['refnr_raw'] AS refnr_raw, t['exclude'] AS exclude, t['sort'] AS sort, t['additiv'] AS additiv,
    t['referenzinfo'] AS referenzinfo, t['lflag'] AS lflag
FROM delivered_rows
WHERE table_name = 't203'
