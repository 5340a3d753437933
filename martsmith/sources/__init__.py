"""Data sources and sinks: declared source schemas, CSV files, committed tables and scratch storage."""
