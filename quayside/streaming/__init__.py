"""Structured Streaming jobs that keep cleaned tables, counters and features current."""
