"""Structured Streaming jobs that maintain the same tables as the batch jobs.

Events can arrive months late, so the jobs use no watermarks and never drop late data.
"""
