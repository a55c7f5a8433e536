"""Incrementally update stored tables from sales feed batches, without a full rebuild."""
