"""Status rules that must be consistent across marts, reports and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.config import INACTIVE_AFTER_DAYS, TOLERANCE_CENTS
from tallymart.functions import column


def is_mismatch(owed_cents: Column | str, paid_cents: Column | str) -> Column:
    """Return whether two totals differ by more than the tolerance, or null if either is null."""
    return F.abs(column(owed_cents) - column(paid_cents)) > TOLERANCE_CENTS


def payment_status(owed_cents: Column | str, paid_cents: Column | str) -> Column:
    """Return ``unpaid``, ``fully_paid``, ``underpaid`` or ``overpaid``; null if paid but the amount owed is unknown."""
    owed = column(owed_cents)
    paid = column(paid_cents)
    return (
        F.when(F.zeroifnull(paid) == 0, "unpaid")
        .when(~is_mismatch(owed, paid), "fully_paid")
        .when(paid < owed, "underpaid")
        .when(paid > owed, "overpaid")
    )


def customer_status(
    order_count: Column | str, last_order_date: Column | str, as_of: Column | str
) -> Column:
    """Return ``new`` for a single order of any age, ``inactive`` past the inactivity threshold, else ``regular``."""
    return (
        F.when(column(order_count) == 1, "new")
        .when(F.datediff(as_of, last_order_date) > INACTIVE_AFTER_DAYS, "inactive")
        .otherwise("regular")
    )
