"""Column expressions for money, UTC timestamps, text and business status rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value
