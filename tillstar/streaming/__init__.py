"""Structured Streaming jobs for the live sales feed and the CSV upload directory."""
