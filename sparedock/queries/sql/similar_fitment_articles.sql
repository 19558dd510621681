WITH fitments AS (
    SELECT genartnr, dlnr, artnr, list(DISTINCT vknzielnr) AS vehicles
    FROM stored_linkages
    WHERE vknzielart = '002' AND artnr IS NOT NULL AND vknzielnr IS NOT NULL
    GROUP BY ALL
    HAVING len(vehicles) >= 5
)
SELECT genartnr, a.dlnr AS dlnr_a, a.artnr AS artnr_a, b.dlnr AS dlnr_b, b.artnr AS artnr_b,
    len(list_intersect(a.vehicles, b.vehicles)) / len(list_distinct(a.vehicles || b.vehicles)) AS similarity
FROM fitments AS a JOIN fitments AS b USING (genartnr)
WHERE a.dlnr < b.dlnr AND similarity >= 0.8
