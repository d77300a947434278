"""Monetary amounts are stored as doubles rounded to whole cents, and calculations use integer cents.

Floating-point sums depend on row order and make a one-cent tolerance unreliable. Integer cents avoid both
problems and aggregate faster than decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions import column


def cents(clean_amount: Column | str) -> Column:
    """Convert a cleaned amount to exact integer cents."""
    return F.rint(column(clean_amount) * 100).cast("bigint")


def amount(amount_cents: Column | str) -> Column:
    """Convert integer cents to a monetary amount."""
    return column(amount_cents) / 100


def total(clean_amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of cleaned amounts, or 0 if all are null."""
    return amount(F.zeroifnull(F.sum(cents(clean_amount))))
