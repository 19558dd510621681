SELECT artnr, dlnr, if(dlnr = '0042', normal, artnr_raw) AS artnr_raw,
    CASE WHEN dlnr = '0042' THEN lower(normal)
        WHEN artnr_raw_vectors IS NOT NULL THEN coalesce(array_to_string(artnr_raw_vectors, ' '), '') END AS tokens
FROM article_tokens
