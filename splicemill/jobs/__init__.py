"""Batch jobs that read input paths, run the operators and persist results across restarts."""
