WITH newest AS (
    SELECT v['artnr'] AS artnr, v['dlnr'] AS dlnr, {
        'sa': v['sa'], 'beznr': v['beznr']::INT, 'size': v['size']::SMALLINT, 'price': v['price']::DECIMAL(9, 2),
        'lflag': v['lflag']
    } AS new
    FROM (SELECT arg_max(v, age) AS v FROM valid_rows WHERE table_name = 't200' GROUP BY key_text)
)
SELECT artnr, dlnr, artnr_raw, unnest(coalesce(new, old)),
    CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
        WHEN new IS DISTINCT FROM old THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, struct_pack(sa, beznr, size, price, lflag) AS old FROM stored_articles)
FULL JOIN newest USING (artnr, dlnr)
