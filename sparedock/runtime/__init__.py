"""The session, shared scratch space and size checks that all jobs use."""
