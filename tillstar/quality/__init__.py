"""Data quality checks for the source data and the dimensional models built from it."""
