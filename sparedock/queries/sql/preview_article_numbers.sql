SELECT delivery, file_path, line_no, t['artnr'] AS artnr,
    regexp_replace(ltrim(t['artnr'], '0'), '[^A-Za-z0-9]', '', 'g') AS artnr_raw
FROM delivered_rows
WHERE table_name = 't200' AND t['dlnr'] = '0042'
