"""Parquet I/O: schema definitions, validating readers, report folders and scratch storage."""
