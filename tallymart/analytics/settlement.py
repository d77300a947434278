"""Seller settlements and aging of outstanding customer balances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import ABANDONED, DELIVERED
from tallymart.functions.money import amount, cents
from tallymart.functions.statuses import is_mismatch
from tallymart.functions.times import utc_date, utc_month
from tallymart.marts.totals import (
    compute_order_balances,
    sum_owed_by_order,
    sum_paid_by_order,
)
from tallymart.operators.frames import union_all
from tallymart.operators.joins import skew_join
from tallymart.operators.lineage import materialize


def seller_settlements(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate sales and allocated payments for delivered, paid orders by seller and purchase month.

    Each order's payments are allocated to its sellers pro rata by item cost, in whole cents; null freight counts as
    zero. The rounding remainder goes to the seller with the highest sales. A null seller covers items without a
    seller and receives the payments of orders whose items are missing or free, so the shares sum to the total
    paid for delivered orders. Orders without a purchase date are grouped under a null month.
    """
    items = _with_known_cost(items)
    paid_orders = materialize(
        orders.filter(F.col("order_status") == DELIVERED)
        .select(
            "order_id", utc_month("order_purchase_timestamp").alias("purchase_month")
        )
        .join(
            compute_order_balances(items, payments).filter(F.isnotnull("paid_cents")),
            "order_id",
        )
    )
    has_item_cost = F.zeroifnull("owed_cents") > 0
    seller_sales = items.groupBy("order_id", "seller_id").agg(
        F.sum(cents("total_price")).alias("sold_cents")
    )
    # Cast to decimal because the product of two amounts can overflow 64 bits.
    share = F.expr("CAST(paid_cents AS decimal(19, 0)) * sold_cents div owed_cents")
    shares = skew_join(
        seller_sales, paid_orders.filter(has_item_cost), "order_id"
    ).withColumn("share_cents", share)
    remainders = (
        shares.filter(F.col("paid_cents") != F.col("owed_cents"))
        .groupBy("order_id", "purchase_month")
        .agg(
            F.max(F.struct("sold_cents", "seller_id"))["seller_id"].alias("seller_id"),
            (F.max("paid_cents") - F.sum("share_cents")).alias("share_cents"),
        )
    )
    unallocated = paid_orders.filter(~has_item_cost).selectExpr(
        "*", "0 AS sold_cents", "paid_cents AS share_cents"
    )
    return (
        union_all([shares, remainders, unallocated])
        .groupBy("seller_id", "purchase_month")
        .agg(
            F.count("sold_cents").alias("order_count"),
            amount(F.sum("sold_cents")).alias("sales_total"),
            amount(F.sum("share_cents")).alias("paid_share"),
        )
    )


def aged_balances(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    run_date: date,
    ages: Sequence[int] = (30, 60, 90, 365),
) -> DataFrame:
    """Aggregate ``receivable`` and ``refund_due`` balances into aging buckets by days since purchase.

    The amount due is the item total for delivered orders and zero for abandoned ones. If a delivered order has
    null freight, its balance excludes that freight and is reported separately: ``receivable_plus_freight`` is a
    lower bound on the amount owed, and ``surplus_before_freight`` may just be the missing freight. In-progress
    orders and delivered orders without items are excluded. ``min_age_days`` is the highest threshold in ``ages``
    that an order has reached, 0 if it has reached none, and null if it has no purchase date.
    """
    status = F.col("order_status")
    owed = sum_owed_by_order(
        _with_known_cost(items),
        F.bool_or(F.isnull("freight_value")).alias("lacks_freight"),
    )
    due = F.when(status == DELIVERED, F.col("owed_cents")).when(
        status.isin(*ABANDONED), 0
    )
    paid = F.zeroifnull("paid_cents")
    default_kind = F.when(paid < due, "receivable").otherwise("refund_due")
    missing_freight_kind = F.when(paid < due, "receivable_plus_freight").otherwise(
        "surplus_before_freight"
    )
    kind = F.when(
        (status == DELIVERED) & F.col("lacks_freight"), missing_freight_kind
    ).otherwise(default_kind)
    age = F.datediff(F.lit(run_date), utc_date("order_purchase_timestamp"))
    age_bucket = F.greatest(
        F.when(age.isNotNull(), 0), *[F.when(age >= days, days) for days in ages]
    )
    return (
        orders.join(owed, "order_id", "left")
        .join(sum_paid_by_order(payments), "order_id", "left")
        .filter(is_mismatch(due, paid))
        .groupBy(kind.alias("kind"), age_bucket.alias("min_age_days"))
        .agg(
            F.count("*").alias("order_count"),
            amount(F.sum(F.abs(due - paid))).alias("balance"),
        )
    )


def _with_known_cost(items: DataFrame) -> DataFrame:
    """Fall back to ``price`` where missing freight leaves ``total_price`` null."""
    return items.withColumn("total_price", F.coalesce("total_price", "price"))
