"""Batch jobs that combine operators with table writes. Each is safe to interrupt and rerun."""
