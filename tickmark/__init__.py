"""Spark jobs that build audit reports from general ledgers and trial balances."""

__version__ = "0.1.0"
