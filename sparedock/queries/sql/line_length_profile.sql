WITH counts AS (SELECT delivery, table_name, length(line)::INT AS line_length, count(*) AS n FROM records GROUP BY ALL)
SELECT delivery, table_name, line_length, n AS record_count,
    n / sum(n) OVER (PARTITION BY delivery, table_name) AS share,
    first(line_length) OVER (PARTITION BY table_name ORDER BY overall DESC, line_length) AS usual_length
FROM (SELECT *, sum(n) OVER (PARTITION BY table_name, line_length) AS overall FROM counts)
