"""Order ledger: one row per order id, combining the order with its item and payment aggregates.

Every check keyed on order id can be derived from the ledger, as can most of the order mart. A job
that runs several checks therefore shuffles each table once instead of once per check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.cleaning.cleaners import ORDER_COLUMNS
from tallymart.config import CANCELLED, DELIVERED
from tallymart.functions.money import cents
from tallymart.functions.statuses import is_mismatch
from tallymart.operators.frames import sum_by, union_all
from tallymart.operators.joins import skew_join
from tallymart.quality.reconciliation import filter_mismatches

# The ledger's aggregate columns. Each is null if the order id has no entries of that type.
LEDGER_METRICS = ("order_rows", "item_rows", "owed_cents", "payment_rows", "paid_cents")


def build_ledger(orders: DataFrame, *entries: DataFrame) -> DataFrame:
    """Sum ``entries`` by order id and full outer join them to ``orders``. Entries with a null id share one row."""
    totals = sum_by(union_all(entries), "order_id")
    return orders.withColumn("order_rows", F.lit(1)).join(totals, "order_id", "full")


def item_entries(items: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ledger entry per item, with a row count of 1 and the amount owed in cents."""
    return items.select(
        "order_id",
        F.lit(1).alias("item_rows"),
        cents("total_price").alias("owed_cents"),
        *extra_cols
    )


def payment_entries(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ledger entry per payment, with a row count of 1 and the amount paid in cents."""
    return payments.select(
        "order_id",
        F.lit(1).alias("payment_rows"),
        cents("payment_value").alias("paid_cents"),
        *extra_cols
    )


def is_complete() -> Column:
    """Return a predicate for ledger rows that have an order, items and payments, as the order mart requires."""
    return (
        F.isnotnull("order_rows")
        & F.isnotnull("item_rows")
        & F.isnotnull("payment_rows")
    )


def issue_counts() -> dict[str, Column]:
    """Map each check to an expression for its issue count per ledger row, null if there are no issues."""
    has_order = F.isnotnull("order_rows")
    has_payments = F.isnotnull("payment_rows")
    is_delivered = F.col("order_status") == DELIVERED
    return {
        "orphan_orders": F.when(has_order & F.isnull("item_rows"), 1),
        "orphan_order_items": F.when(~has_order, F.col("item_rows")),
        "orphan_payments": F.when(~has_order, F.col("payment_rows")),
        "payment_mismatch": F.when(is_mismatch("owed_cents", "paid_cents"), 1),
        "delivered_unpaid": F.when(
            is_delivered & has_payments & F.isnull("paid_cents"), 1
        ),
        "delivered_unpaid_strict": F.when(is_delivered & ~has_payments, 1),
        "cancelled_paid": F.when(
            (F.col("order_status") == CANCELLED) & has_payments, 1
        ),
    }


def has_issues() -> Column:
    """Return a predicate for ledger rows that fail at least one check."""
    return F.coalesce(*issue_counts().values()).isNotNull()


def offending_rows(
    ledger: DataFrame, items: DataFrame, payments: DataFrame
) -> dict[str, DataFrame]:
    """Return the failing rows for each check, given the ``ledger`` built from these items and payments."""
    flagged = {
        check: ledger.filter(count.isNotNull())
        for check, count in issue_counts().items()
    }

    def filter_to_flagged_orders(df: DataFrame, check: str) -> DataFrame:
        return skew_join(df, flagged[check].select("order_id"), "order_id", "left_semi")

    return {
        **{check: df.select(*ORDER_COLUMNS) for check, df in flagged.items()},
        "orphan_order_items": filter_to_flagged_orders(
            items, "orphan_order_items"
        ).union(items.filter(F.isnull("order_id"))),
        "orphan_payments": filter_to_flagged_orders(payments, "orphan_payments"),
        "payment_mismatch": filter_mismatches(ledger),
    }
