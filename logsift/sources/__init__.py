"""Readers for log tables and raw CSV log files, and writers for reports."""
