SELECT delivery, file_path, line_no, clean['dlnr'] AS dlnr, clean['sa'] AS sa, clean['adressart'] AS adressart,
    clean['name'] AS name, clean['lflag'] AS lflag, count(*) OVER address - 1 AS dropped
FROM cleaned
WHERE table_name = 't040'
WINDOW address AS (PARTITION BY file, clean['dlnr'], clean['adressart'])
QUALIFY line_no = min(line_no) OVER address
