"""Data sources and sinks: the raw export, the warehouse and incrementally maintained tables."""
