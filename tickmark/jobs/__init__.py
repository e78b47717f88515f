"""Batch jobs. Each reads from the given input paths and writes under an output directory."""
