"""End-to-end jobs and report queries, each a function of a session and paths."""
