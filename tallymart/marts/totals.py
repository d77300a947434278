"""Amounts owed and paid per order.

Items and payments are pre-aggregated to one row per order before any join. This reduces shuffle volume for
bulk orders and lets downstream joins reuse the partitioning by order id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import amount, cents
from tallymart.operators.frames import union_all


def sum_owed_by_order(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``owed_cents`` (null if all item totals are null) and any ``extra_aggs`` by order id."""
    valid_items = items.filter(F.isnotnull("order_id"))
    return valid_items.groupBy("order_id").agg(
        F.sum(cents("total_price")).alias("owed_cents"), *extra_aggs
    )


def sum_paid_by_order(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``paid_cents`` and any ``extra_aggs`` by order id."""
    valid_payments = payments.filter(F.isnotnull("order_id"))
    return valid_payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("paid_cents"), *extra_aggs
    )


def compute_order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``owed_cents`` and ``paid_cents`` for every order id in either table, using a single shuffle."""
    entries = union_all(
        [
            items.select("order_id", cents("total_price").alias("owed")),
            payments.select("order_id", cents("payment_value").alias("paid")),
        ]
    )
    return (
        entries.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.sum("owed").alias("owed_cents"), F.sum("paid").alias("paid_cents"))
    )


def report_total_columns() -> list[Column]:
    """Return the :func:`compute_order_balances` totals as currency amounts, aliased to their report column names."""
    return [
        amount("owed_cents").alias("calculated_total_oi"),
        amount("paid_cents").alias("calculated_total_payments"),
    ]


def order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return item and payment totals per order id, including ids missing from the orders table."""
    return compute_order_balances(items, payments).select(
        "order_id", *report_total_columns()
    )
