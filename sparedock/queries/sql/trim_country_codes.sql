SELECT dlnr, sa, trim(lkz, ' ') AS lkz, entry, lflag, lkz <> trim(lkz, ' ') AS changed FROM stored_countries
