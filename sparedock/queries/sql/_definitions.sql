WITH
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS ws
    FROM unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288]) AS codes(code)
),
-- Each table's loaded columns with a length or type. A star marks the primary key.
target_tables(table_name, columns) AS (VALUES
    ('t001', 'dlnr:4 sa:3 release:4 datum:8 kzvoll:1 khernr:6 marke:20 referenzdat:4 filler:4 format:3 lflag:1'),
    ('t030', 'reserviert:22 *dlnr:4 sa:3 *beznr:9 *sprachnr:3 bez:200 lflag:1'),
    ('t040', '*dlnr:4 sa:3 *adressart:3 name:40 lflag:1'),
    ('t042', '*dlnr:bigint sa:3 *lkz:3 *entry:bigint lflag:1'),
    ('t110', '*modnr:int hernr:int name:20 lflag:1'),
    ('t120', '*typenr:int name:20 lflag:1'),
    ('t200', '*artnr:22 artnr_raw:22 *dlnr:4 sa:3 beznr:int size:smallint price:money lflag:1'),
    ('t203', '*artnr_dlnr_khernr_refnr_sort:59 artnr:22 dlnr:4 sa:3 khernr:6 lkz:3 refnr:22 refnr_raw:22 exclude:1 '
        || 'sort:5 additiv:1 referenzinfo:3 lflag:1'),
    ('t204', '*ersatznr_artnr_dlnr:122 artnr:22 dlnr:4 sa:3 lkz:3 ersatznr:96 ersatznr_raw:96 exclude:1 sort:5 '
        || 'lflag:5'),
    ('t209', '*artnr_dlnr_lkz_eannr:42 artnr:22 dlnr:4 sa:3 lkz:3 exclude:1 eannr:13 lflag:1'),
    ('t210', '*artnr_dlnr_sortnr:29 artnr:22 dlnr:4 sa:3 sortnr:3 kritnr:4 kritwert:30 lflag:1'),
    ('t211', '*artnr_dlnr_genartnr:31 artnr:22 dlnr:4 sa:3 genartnr:5 lflag:1'),
    ('t232', '*artnr_dlnr_sortnr:29 artnr:22 dlnr:4 sa:3 lkz:3 sortnr:2 dokumentenart:3 docnr:15 lflag:1'),
    ('t320', '*genartnr:5 beznr:bigint lflag:1'),
    ('t400', '*artnr_dlnr_genartnr_vknzielart_vknzielnr_lfdnr:52 artnr:22 dlnr:4 sa:3 genartnr:5 vknzielart:3 '
        || 'vknzielnr:int lfdnr:int lflag:1')
),
target_columns AS (
    SELECT table_name, ordinal, ltrim(split_part(entry, ':', 1), '*') AS column_name,
        split_part(entry, ':', 2) AS kind, entry LIKE '*%' AS is_key
    FROM target_tables, unnest(string_split(columns, ' ')) WITH ORDINALITY AS listed(entry, ordinal)
),
-- The line forms: their shortest and longest length, and each field's first and last place.
form_texts(table_name, shortest, longest, fields) AS (VALUES
    ('t001', 58, 58, 'dlnr:1:4 sa:5:7 release:8:11 datum:12:19 kzvoll:20:20 khernr:21:26 marke:27:46 '
        || 'referenzdat:47:50 filler:51:54 format:55:57 lflag:58:58'),
    ('t030', 102, 102, 'reserviert:1:22 dlnr:23:26 sa:27:29 beznr:30:38 sprachnr:39:41 bez:42:101 lflag:102:102'),
    ('t030 short', 20, NULL, 'beznr:1:9 sprachnr:10:12 dlnr:13:16 sa:17:19 bez:20:-2 lflag:-1:-1'),
    ('t040', 51, 51, 'dlnr:1:4 sa:5:7 adressart:8:10 name:11:50 lflag:51:51'),
    ('t042', 20, NULL, 'dlnr:1:4 sa:5:7 lkz:8:10 entry:11:19 lflag:20:20'),
    ('t110', 39, 39, 'modnr:1:9 hernr:10:18 name:19:38 lflag:39:39'),
    ('t120', 28, NULL, 'typenr:1:7 name:8:27 lflag:28:28'),
    ('t200', 53, 53, 'ARTICLE beznr:30:38 size:39:43 price:44:52 lflag:53:53'),
    ('t203', 71, 71, 'ARTICLE khernr:30:35 refnr:36:57 refnr_raw:36:57 referenzinfo:58:60 exclude:61:61 '
        || 'additiv:62:62 sort:63:67 lkz:68:70 lflag:71:71'),
    ('t204', 61, 61, 'ARTICLE ersatznr:30:51 ersatznr_raw:30:51 sort:52:56 lflag:57:61'),
    ('t204', 135, 135, 'ARTICLE ersatznr:30:125 ersatznr_raw:30:125 sort:126:130 lflag:131:135'),
    ('t209', 47, 48, 'ARTICLE lkz:30:32 exclude:33:33 eannr:34:46 lflag:47:47'),
    ('t210', 67, NULL, 'ARTICLE kritnr:30:33 kritwert:34:63 sortnr:64:66 lflag:67:67'),
    ('t211', 35, 35, 'ARTICLE genartnr:30:34 lflag:35:35'),
    ('t232', 47, NULL, 'ARTICLE sortnr:30:31 docnr:32:46 dokumentenart:32:34'),
    ('t320', 24, NULL, 'genartnr:1:5 beznr:6:23 lflag:24:24'),
    ('t400', 56, NULL, 'ARTICLE genartnr:30:34 vknzielart:35:37 vknzielnr:38:46 lfdnr:47:55 lflag:56:56')
),
line_forms AS (
    SELECT table_name, shortest, longest, [
        {'name': split_part(f, ':', 1), 'first': split_part(f, ':', 2)::INT, 'last': split_part(f, ':', 3)::INT}
        FOR f IN string_split(replace(fields, 'ARTICLE', 'artnr:1:22 dlnr:23:26 sa:27:29'), ' ')
    ] AS fields
    FROM form_texts
),
data_lines AS (
    SELECT delivery_lines.*, 't' || file_path[-8:-6] AS table_name, trim(line, ws) <> '' AS is_record,
        't' || file_path[-8:-6] IN (SELECT table_name FROM target_tables) AS known,
        {'name': file_path[-8:], 'delivery': delivery, 'path': file_path} AS file
    FROM delivery_lines, white_space
    WHERE regexp_matches(file_path, '(^|/)[0-9]{3}\.[0-9]{4}$')
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) AS record_no,
        table_name = 't030' AND length(line) <> 102 AS is_short, if(is_short, ltrim(line, ws), line) AS text
    FROM data_lines, white_space
    WHERE is_record
),
-- Records of known tables with their untrimmed fields in "raw", which is null for a reject.
matched AS (
    SELECT records.*, map([f.name FOR f IN fields], [text[f.first:f.last] FOR f IN fields]) AS raw
    FROM records
    LEFT JOIN line_forms ON line_forms.table_name = records.table_name || if(is_short, ' short', '')
        AND length(text) BETWEEN shortest AND coalesce(longest, 2147483647)
    WHERE known
),
cleaned AS (
    SELECT *, map(map_keys(raw), [coalesce(nullif(trim(x, ws), ''), x) FOR x IN map_values(raw)]) AS clean
    FROM matched
    WHERE raw IS NOT NULL
),
-- One row per accepted record and column.
cell_texts AS (
    SELECT delivery, file_path, line_no, target_columns.*, CASE
        WHEN column_name LIKE '%artnr_dlnr%' THEN CASE table_name
            WHEN 't203' THEN clean['artnr'] || clean['dlnr'] || clean['khernr'] || clean['refnr'] || clean['sort']
            WHEN 't204' THEN raw['ersatznr'] || line[:26]
            WHEN 't209' THEN line[:26] || raw['lkz'] || raw['eannr']
            WHEN 't210' THEN line[:26] || raw['kritnr'][:3]
            WHEN 't211' THEN line[:26] || raw['genartnr']
            WHEN 't232' THEN line[:26] || raw['sortnr'] || ' '
            WHEN 't400' THEN line[:26] || line[30:55] END
        WHEN table_name = 't042' AND column_name = 'lkz' THEN trim(raw['lkz'], ws)
        WHEN table_name = 't030' AND NOT (is_short AND column_name = 'lflag')
            THEN nullif(trim(raw[column_name], ws), '')
        ELSE clean[column_name] END AS value
    FROM cleaned JOIN target_columns USING (table_name)
    QUALIFY table_name <> 't040' OR line_no = min(line_no) OVER (PARTITION BY file, clean['dlnr'], clean['adressart'])
),
cells AS (
    SELECT *, try_cast(kind AS INT) AS max_length,
        regexp_full_match(value, if(kind = 'money', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', '[+-]?[0-9]+')) AS is_number,
        CASE WHEN max_length IS NOT NULL THEN value
            WHEN NOT is_number THEN NULL
            WHEN kind = 'money' THEN try_cast(round(value::DECIMAL(30, 10), 2) AS DECIMAL(9, 2))::VARCHAR
            WHEN kind = 'smallint' THEN try_cast(value AS SMALLINT)::VARCHAR
            ELSE value::BIGINT::VARCHAR END AS converted,
        CASE WHEN value IS NULL THEN if(is_key, 'null_key', NULL)
            WHEN length(value) > max_length THEN 'too_long'
            WHEN converted IS NULL THEN if(is_number, 'out_of_range', 'not_a_number') END AS violation
    FROM cell_texts
),
stored_cells AS (
    SELECT table_name, id, ordinal, column_name, is_key,
        if(kind = 'money', (id ->> column_name)::DECIMAL(9, 2)::VARCHAR, id ->> column_name) AS converted
    FROM (
        SELECT 't042' AS table_name, to_json(s) AS id FROM stored_countries AS s
        UNION ALL SELECT 't200', to_json(s) FROM stored_articles AS s
        UNION ALL SELECT 't203', to_json(s) FROM stored_references AS s
        UNION ALL SELECT 't400', to_json(s) FROM stored_linkages AS s
    ) JOIN target_columns USING (table_name)
),
-- Delivered and stored rows alike. "t" maps columns to cleaned texts and "v" to converted ones.
assembled AS (
    SELECT delivery, file_path, line_no, table_name,
        map(list(column_name), list(value)) AS t, map(list(column_name), list(converted)) AS v,
        string_agg(cell, chr(9) ORDER BY ordinal) AS row_text,
        string_agg(cell, chr(9) ORDER BY ordinal) FILTER (is_key) AS key_text,
        count(violation) = 0 AS is_valid
    FROM (
        SELECT *, coalesce(converted.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n')
            .replace(chr(13), '\r'), '\N') AS cell
        FROM (FROM cells UNION ALL BY NAME FROM stored_cells)
    )
    GROUP BY delivery, file_path, line_no, table_name, id
),
plan AS (
    SELECT if(is_folder, delivery, delivery[:-4]) AS supplier_id, if(is_folder, 'folder', 'archive') AS kind, delivery,
        regexp_full_match(supplier_id, '[0-9]+') AS is_digits,
        if(is_digits AND length(supplier_id) < 4, lpad(supplier_id, 4, '0'), supplier_id) AS dlnr_text,
        if(is_digits, try_cast(supplier_id AS BIGINT), NULL) AS dlnr_number
    FROM delivery_listing
    WHERE (is_folder OR delivery ILIKE '%.7z') AND regexp_full_match(supplier_id, '[A-Za-z0-9_.-]+')
        AND supplier_id NOT IN ('.', '..') AND NOT contains(lower(supplier_id), '_logistics')
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY kind, delivery) = 1
),
owned AS (
    SELECT assembled.*, coalesce(owners, []) AS owners
    FROM assembled LEFT JOIN (
        SELECT false AS is_number, dlnr_text AS code, list(supplier_id) AS owners FROM plan GROUP BY ALL
        UNION ALL SELECT true, dlnr_number::VARCHAR, list(supplier_id) FROM plan GROUP BY ALL
    ) ON is_number = (table_name = 't042') AND code = trim(v['dlnr'], ' ')
),
stored_rows AS (FROM owned WHERE delivery IS NULL),
delivered_rows AS (
    SELECT owned.*, supplier_id, file, is_short, {'at': received_at, 'file': file, 'line': line_no} AS age
    FROM owned JOIN records USING (delivery, file_path, line_no) LEFT JOIN plan USING (delivery)
),
valid_rows AS (FROM delivered_rows WHERE is_valid),
-- Three kinds of load: which stored rows stay, which delivered rows take part, and which of those load.
staying AS (
    SELECT 'batch' AS job, * FROM stored_rows WHERE owners = []
    UNION ALL SELECT 'refresh', * FROM stored_rows WHERE NOT EXISTS (FROM plan)
    UNION ALL SELECT 'reload', * FROM stored_rows
    WHERE trim(v['dlnr'], ' ') IS DISTINCT FROM if(table_name = 't042', '42', '0042')
),
arriving AS (
    SELECT 'batch' AS job, * FROM delivered_rows WHERE coalesce(list_max(owners), '') <= supplier_id
    UNION ALL SELECT 'refresh', * FROM delivered_rows WHERE supplier_id IS NOT NULL
    UNION ALL SELECT 'reload', * FROM delivered_rows WHERE delivery = '0042'
),
loaded AS (
    FROM (
        SELECT arriving.*, NOT arriving.is_valid OR staying.key_text IS NOT NULL OR (key_text IS NOT NULL
            AND row_number() OVER (PARTITION BY job, table_name, key_text, arriving.is_valid
                ORDER BY supplier_id, file, arriving.line_no) > 1) AS is_bad
        FROM arriving LEFT JOIN staying USING (job, table_name, key_text)
    )
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY job, file)
),
article_tokens AS (
    SELECT *, regexp_replace(ltrim(artnr, '0'), '[^A-Za-z0-9]', '', 'g') AS normal, nullif(lower(normal), '') AS token
    FROM stored_articles
),
reference_tokens AS (
    SELECT *, regexp_replace(ltrim(refnr, '0'), '[^A-Za-z0-9]', '', 'g') AS normal, nullif(lower(normal), '') AS token
    FROM stored_references
),
search_tokens AS (
    SELECT DISTINCT search_id,
        nullif(lower(regexp_replace(ltrim(trim(term, ws), '0'), '[^A-Za-z0-9]', '', 'g')), '') AS token
    FROM number_searches, white_space
),
search_index AS (
    SELECT token, dlnr, artnr, bool_or(own) AS is_own, count(*) FILTER (NOT own) AS reference_count
    FROM (
        SELECT token, dlnr, artnr, true AS own FROM article_tokens
        UNION ALL SELECT token, dlnr, artnr, false FROM reference_tokens SEMI JOIN stored_articles USING (dlnr, artnr)
    )
    WHERE token IS NOT NULL
    GROUP BY ALL
),
job_states AS (
    SELECT job_id, max(seq) AS last_seq, arg_min(updated_at, seq) AS started_at,
        if(arg_max(finished, seq), arg_max(updated_at, seq) FILTER (finished), NULL) AS finished_at,
        arg_max(nullif(status, ''), seq) AS status, arg_max(dry_run, seq) AS dry_run,
        arg_max(message, seq) AS message, arg_max(progress, seq) AS progress,
        coalesce(len(arg_max(errors, seq)), 0)::INT AS error_count, arg_max(errors, seq) AS errors
    FROM job_updates
    GROUP BY job_id
),
batches AS (
    SELECT job_id, status, try_cast(progress AS JSON) AS saved
    FROM job_states
    WHERE (saved ->> 'kind') = 'supplier_batch'
)
