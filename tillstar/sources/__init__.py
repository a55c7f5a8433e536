"""Data sources and sinks: files, databases, CSV deliveries and scratch storage."""
