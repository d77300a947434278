"""Business rule checks for orders with inconsistent statuses, payments or timestamps."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import CANCELLED, DELIVERED
from tallymart.marts.totals import sum_paid_by_order
from tallymart.operators.joins import distinct_keys

# Order lifecycle steps and their timestamp columns, in expected chronological order.
ORDER_STEPS = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
}


def delivered_unpaid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return delivered orders that have payment rows whose values are all null.

    Cleaning removes such rows, so in the daily run this only guards against a corrupt payments table.
    Use :func:`delivered_unpaid_strict` to find orders with no payments at all.
    """
    null_totals = sum_paid_by_order(payments).filter(F.isnull("paid_cents"))
    return orders.filter(F.col("order_status") == DELIVERED).join(
        null_totals, "order_id", "left_semi"
    )


def delivered_unpaid_strict(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return delivered orders with no payments."""
    return orders.filter(F.col("order_status") == DELIVERED).join(
        distinct_keys(payments, "order_id"), "order_id", "left_anti"
    )


def cancelled_paid(
    orders: DataFrame, payments: DataFrame, statuses: Sequence[str] = (CANCELLED,)
) -> DataFrame:
    """Return cancelled orders that have a payment. ``statuses`` lists the values treated as cancelled."""
    cancelled = orders.filter(F.col("order_status").isin(*statuses))
    return cancelled.join(distinct_keys(payments, "order_id"), "order_id", "left_semi")


def timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and pair of lifecycle steps whose timestamps are out of sequence."""
    comparisons = [
        F.struct(
            F.lit(earlier).alias("earlier_step"),
            F.lit(later).alias("later_step"),
            (
                F.unix_seconds(ORDER_STEPS[earlier])
                - F.unix_seconds(ORDER_STEPS[later])
            ).alias("seconds_early"),
        )
        for earlier, later in combinations(ORDER_STEPS, 2)
    ]
    return orders.select("order_id", F.inline(F.array(*comparisons))).filter(
        F.col("seconds_early") > 0
    )
