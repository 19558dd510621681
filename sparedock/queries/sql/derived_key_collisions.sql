SELECT table_name, coalesce(t['artnr_dlnr_khernr_refnr_sort'], t['artnr_dlnr_sortnr']) AS row_key,
    count(DISTINCT [t['artnr'], t['dlnr'], t['khernr'], t['refnr_raw'], t['sort'], t['kritnr']]) AS identities,
    count(*) AS row_count
FROM delivered_rows
WHERE table_name IN ('t203', 't210')
GROUP BY ALL
HAVING identities > 1
