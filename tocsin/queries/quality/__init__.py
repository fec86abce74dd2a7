"""Data quality checks on the logs and job outputs."""
