"""Structured Streaming jobs that incrementally process ledger files and the change feed."""
