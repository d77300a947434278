"""Incremental table updates from the daily drops of order versions and payments that follow a full export."""
