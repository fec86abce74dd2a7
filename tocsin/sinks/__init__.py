"""Output sinks: declared target tables, written by append or by keyed upsert."""
