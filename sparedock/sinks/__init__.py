"""Output sinks: target tables, the job log, bulk-load text files and relational databases."""
