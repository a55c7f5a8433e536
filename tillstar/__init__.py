"""Retail analytics on Spark: from wide sales records to a star schema, reports and marts."""

__version__ = "0.1.0"
