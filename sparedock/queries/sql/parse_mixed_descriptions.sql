SELECT delivery, file_path, line_no, if(is_short, 'short', 'long') AS form, t['reserviert'] AS reserviert,
    t['dlnr'] AS dlnr, t['sa'] AS sa, t['beznr'] AS beznr, t['sprachnr'] AS sprachnr, t['bez'] AS bez,
    t['lflag'] AS lflag
FROM delivered_rows
WHERE table_name = 't030'
