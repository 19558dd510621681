WITH states AS (
    SELECT v['dlnr'] AS dlnr, v['artnr'] AS artnr, age['at'] AS valid_from, arg_max({
        'beznr': v['beznr']::INT, 'size': v['size']::SMALLINT, 'price': v['price']::DECIMAL(9, 2), 'lflag': v['lflag']
    }, age) AS state
    FROM valid_rows WHERE table_name = 't200' GROUP BY ALL
)
SELECT dlnr, artnr, row_number() OVER in_time AS version_no, unnest(state), valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY dlnr, artnr ORDER BY valid_from))
WINDOW in_time AS (PARTITION BY dlnr, artnr ORDER BY valid_from)
