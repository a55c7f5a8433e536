"""Star and snowflake schemas derived from the wide sales table."""
