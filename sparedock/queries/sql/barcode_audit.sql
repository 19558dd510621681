SELECT eannr,
    CASE WHEN NOT regexp_full_match(eannr, '[0-9]{13}') THEN 'bad_format'
        WHEN list_sum([try_cast(eannr[i] AS INT) * (3 - i % 2 * 2) FOR i IN range(1, 14)]) % 10 = 0 THEN 'ok'
        ELSE 'bad_check_digit' END AS verdict,
    count(DISTINCT [t['dlnr'], t['artnr']]) AS article_count, count(DISTINCT t['dlnr']) AS supplier_count
FROM (SELECT t, t['eannr'] AS eannr FROM delivered_rows, white_space WHERE trim(t['eannr'], ws) <> '')
GROUP BY eannr
