"""Structured Streaming jobs that incrementally update cohorts, features, metrics and models.

Each job stores its checkpoint and tables in one directory and resumes from the checkpoint when restarted
on that directory. No job uses a watermark, so late data is never dropped.
"""
