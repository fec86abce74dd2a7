"""Windowing and stateful streaming operators. Each also runs in batch mode for backfills."""
