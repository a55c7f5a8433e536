"""Analyses of customers, products, stores and suppliers beyond the standard reports."""
