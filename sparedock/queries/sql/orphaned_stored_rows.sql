SELECT table_name, dlnr, count(*) AS row_count, count(*) - count(dlnr || artnr) AS unassigned_rows,
    count(dlnr || artnr) - count(found) AS orphan_rows
FROM (
    SELECT 't203' AS table_name, dlnr, artnr FROM stored_references
    UNION ALL SELECT 't400', dlnr, artnr FROM stored_linkages
) LEFT JOIN (SELECT dlnr, artnr, true AS found FROM stored_articles) USING (dlnr, artnr)
GROUP BY ALL
