SELECT table_name, if(regexp_full_match(code, '[0-9]{1,4}'), code, 'other') AS supplier, count(*) AS row_count,
    1::BIGINT AS write_count
FROM (SELECT table_name, trim(v['dlnr'], ' ') AS code FROM stored_rows)
GROUP BY table_name, supplier
