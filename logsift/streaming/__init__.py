"""Structured Streaming jobs over arriving log lines and landing CSV files."""
