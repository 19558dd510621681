WITH cited AS (
    SELECT delivery, table_name, v['dlnr'] AS dlnr, v['artnr'] AS artnr FROM valid_rows WHERE artnr IS NOT NULL
)
SELECT delivery, table_name, dlnr, artnr, count(*) AS orphan_rows
FROM cited
ANTI JOIN (FROM cited WHERE table_name = 't200') USING (delivery, dlnr, artnr)
ANTI JOIN stored_articles USING (dlnr, artnr)
GROUP BY ALL
