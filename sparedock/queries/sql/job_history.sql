SELECT job_id, started_at, finished_at, status, dry_run, message, error_count
FROM job_states
ORDER BY job_id DESC
LIMIT 50
