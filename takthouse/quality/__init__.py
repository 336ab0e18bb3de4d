"""Data quality checks for the raw tables, and data loss metrics for the sensor feed and interval loads."""
