"""Readers and writers for dumps, tables, archives, models and intermediate results."""
