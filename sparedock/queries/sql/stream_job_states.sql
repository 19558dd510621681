SELECT * EXCLUDE (errors) FROM job_states
