"""Predefined queries from all packages. Each takes a SparkSession and a folder of raw Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymart.analytics import queries as analytics
from tallymart.cleaning import queries as cleaning
from tallymart.drops import queries as drops
from tallymart.marts import queries as marts
from tallymart.models import queries as models
from tallymart.plans import queries as plans
from tallymart.quality import queries as quality


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: query
        for module in (cleaning, quality, marts, plans, drops, analytics, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    }
