WITH planned AS (FROM valid_rows WHERE supplier_id IS NOT NULL)
SELECT v['vknzielnr']::INT AS typenr, v['genartnr'] AS genartnr, vehicle_name,
    count(DISTINCT [v['dlnr'], v['artnr']]) AS article_count, count(DISTINCT v['dlnr']) AS supplier_count
FROM planned
LEFT JOIN (SELECT v['typenr'] AS vehicle, arg_max(v['name'], age) AS vehicle_name FROM planned GROUP BY ALL)
    ON vehicle = v['vknzielnr']
WHERE v['vknzielart'] = '002'
GROUP BY ALL
