WITH planned AS (SELECT *, v['dlnr'] AS dlnr, v['artnr'] AS artnr FROM valid_rows WHERE supplier_id IS NOT NULL),
sheets AS (
    SELECT dlnr, artnr, arg_max(v['price'], age)::DECIMAL(9, 2) AS price, arg_max(v['beznr'], age)::INT AS beznr,
        min(v['genartnr']) FILTER (table_name = 't211') AS genartnr,
        count(DISTINCT [v['khernr'], v['refnr']]) FILTER (table_name = 't203') AS reference_count,
        count(DISTINCT v['eannr']) FILTER (trim(v['eannr'], ws) <> '') AS barcode_count,
        count(DISTINCT v['kritnr']) AS criteria_count,
        count(DISTINCT v['vknzielnr']) FILTER (v['vknzielart'] = '002') AS vehicle_count
    FROM planned, white_space
    GROUP BY dlnr, artnr
    HAVING bool_or(table_name = 't200')
),
texts AS (
    SELECT dlnr, try_cast(v['beznr'] AS INT) AS beznr, last(v['bez'] ORDER BY age) AS description
    FROM planned
    WHERE v['sprachnr'] = '001' AND regexp_full_match(v['beznr'], '[0-9]+')
    GROUP BY ALL
)
SELECT dlnr, artnr, price, beznr, description, genartnr, reference_count, barcode_count, criteria_count, vehicle_count
FROM sheets LEFT JOIN texts USING (dlnr, beznr)
