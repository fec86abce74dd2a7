"""Reports and streaming tables for service errors."""

DATABASE = "monitoring"
