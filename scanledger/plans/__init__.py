"""Batch jobs that connect operators to tables and folders. Every job is safe to interrupt and rerun."""
