SELECT delivery, file_path, line_no, nullif(trim(rest[1:9], ws), '') AS beznr,
    nullif(trim(rest[10:12], ws), '') AS sprachnr, nullif(trim(rest[13:16], ws), '') AS dlnr,
    nullif(trim(rest[17:19], ws), '') AS sa, nullif(trim(rest[20:-2], ws), '') AS bez, rest[-1] AS lflag
FROM (SELECT *, ltrim(line, ws) AS rest FROM records WHERE table_name = 't030')
WHERE length(rest) >= 20
