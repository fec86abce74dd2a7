"""Job definitions, table declarations and job execution."""
