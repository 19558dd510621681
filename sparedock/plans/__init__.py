"""End-to-end jobs. Each reads and validates its sources, updates a target atomically and logs the run."""
