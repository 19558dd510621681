SELECT search_id, token, count(*) FILTER (is_own) AS own_matches,
    count(*) FILTER (reference_count > 0) AS reference_matches,
    first(dlnr ORDER BY is_own DESC, dlnr, artnr) AS best_dlnr,
    first(artnr ORDER BY is_own DESC, dlnr, artnr) AS best_artnr
FROM search_tokens LEFT JOIN search_index USING (token)
GROUP BY ALL
