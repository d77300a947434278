"""End-to-end pipelines: the transformations, and the daily run from raw CSV to reports."""
