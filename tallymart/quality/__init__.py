"""Data quality: referential integrity checks, payment reconciliation, root cause analysis and run reports."""
