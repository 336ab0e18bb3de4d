"""The persisted star schema and its setup, staging and load jobs."""
