SELECT coalesce(e.level, 'error') AS level, coalesce(e.table_name, '') AS table_name,
    split_part(coalesce(e.message, ''), chr(10), 1) AS headline, count(DISTINCT job_id) AS job_count,
    count(DISTINCT job_id) FILTER (status = 'completed') AS completed_jobs, max(job_id) AS last_job_id
FROM (SELECT job_id, status, unnest(errors) AS e FROM job_states)
WHERE e IS NOT NULL
GROUP BY ALL
