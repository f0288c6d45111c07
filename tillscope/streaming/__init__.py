"""Structured Streaming jobs that keep the day table and its derived tables current."""
