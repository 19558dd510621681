SELECT token, dlnr, artnr, is_own, reference_count FROM search_index
