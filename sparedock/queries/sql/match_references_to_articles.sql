SELECT r.dlnr, r.artnr, a.dlnr AS matched_dlnr, a.artnr AS matched_artnr, token, count(*) AS reference_count
FROM reference_tokens AS r JOIN article_tokens AS a USING (token)
WHERE r.artnr IS NOT NULL AND r.dlnr <> a.dlnr
GROUP BY ALL
