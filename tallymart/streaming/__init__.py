"""Structured Streaming jobs that apply the batch rules incrementally.

Each job takes streams of raw rows and a folder on shared storage for its checkpoint and output tables.
When restarted on the same folder, it resumes without losing or duplicating rows. If catalog names are
provided, its tables can be queried by those names as soon as it starts.
"""
