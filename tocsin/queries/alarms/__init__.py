"""Alarm jobs that maintain windowed counts of live topics in keyed tables."""

DATABASE = "alarms"
