WITH RECURSIVE successors AS (
    SELECT t['dlnr'] AS dlnr, t['artnr'] AS artnr, first(t['ersatznr'] ORDER BY t['sort'], t['ersatznr']) AS successor
    FROM delivered_rows, white_space
    WHERE trim(t['artnr'], ws) <> '' AND trim(t['ersatznr'], ws) <> ''
    GROUP BY ALL
),
walks AS (
    SELECT dlnr, artnr, successor AS reached, [artnr] AS passed FROM successors
    UNION ALL
    SELECT w.dlnr, w.artnr, s.successor, list_append(passed, reached)
    FROM walks AS w JOIN successors AS s ON s.dlnr = w.dlnr AND s.artnr = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (FROM walks AS w ANTI JOIN successors AS s ON s.dlnr = w.dlnr AND s.artnr = reached)
SELECT dlnr, artnr, successor, reached AS final_artnr, len(passed) AS hops, reached IS NULL AS loops
FROM successors LEFT JOIN ends USING (dlnr, artnr)
