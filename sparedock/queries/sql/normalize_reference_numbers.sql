SELECT artnr_dlnr_khernr_refnr_sort AS row_key, dlnr, refnr, if(dlnr = '0042', normal, refnr_raw) AS refnr_raw,
    CASE WHEN dlnr = '0042' THEN lower(normal)
        WHEN short_name_vectors IS NOT NULL THEN coalesce(array_to_string(short_name_vectors, ' '), '') END AS tokens
FROM reference_tokens
