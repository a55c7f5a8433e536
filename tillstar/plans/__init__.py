"""Batch jobs that load CSV files, build the star schema, and publish reports and marts."""
