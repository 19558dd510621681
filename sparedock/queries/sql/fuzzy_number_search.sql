SELECT s.token AS search_token, a.token AS article_token, search_count, article_count
FROM (
    SELECT token, count(*) AS search_count FROM search_tokens ANTI JOIN article_tokens USING (token) GROUP BY ALL
) AS s
JOIN (SELECT token, count(*) AS article_count FROM article_tokens GROUP BY ALL) AS a
    ON abs(length(s.token) - length(a.token)) <= 1 AND levenshtein(s.token, a.token) = 1
