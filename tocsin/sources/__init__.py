"""Data sources: connectors, JSON decoding and source table definitions."""
