"""Detect when an issue started by comparing its rate per purchase week with a rolling baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.times import utc_week
from tallymart.quality.ledger import (
    issue_counts,
    item_entries,
    build_ledger,
    payment_entries,
)

# Checks that flag existing orders and can therefore be grouped by purchase week.
_DATED_CHECKS = (
    "orphan_orders",
    "payment_mismatch",
    "delivered_unpaid_strict",
    "cancelled_paid",
)


def weekly_issue_rates(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    baseline_weeks: int = 8,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return the fraction of orders flagged by each check for every week with purchases.

    The issues log only shows totals, which grow with order volume. This is a control chart of proportions (p-chart):
    ``is_alarm`` marks a rate more than ``sigmas`` standard errors above the rate of the preceding ``baseline_weeks``.
    The test smooths the baseline, includes its sampling error and tolerates one affected order, so a single occurrence
    of a rare issue raises no alarm. If the baseline has no orders, ``baseline_rate`` is null and there is no alarm.
    """
    counts = (
        build_ledger(orders, item_entries(items), payment_entries(payments))
        .filter(F.isnotnull("order_purchase_timestamp"))
        .groupBy(utc_week("order_purchase_timestamp").alias("week_start"))
        .agg(
            F.count("*").alias("order_count"),
            *[F.count(issue_counts()[check]).alias(check) for check in _DATED_CHECKS]
        )
        .unpivot(
            ["week_start", "order_count"],
            list(_DATED_CHECKS),
            "issue",
            "affected_orders",
        )
    )
    # Each window partition has only one row per week.
    window = (
        Window.partitionBy("issue")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_affected = F.sum("affected_orders").over(window)
    baseline_orders = F.sum("order_count").over(window)
    smoothed_rate = (baseline_affected + 1) / (baseline_orders + 2)
    limit = smoothed_rate + sigmas * F.sqrt(
        smoothed_rate
        * (1 - smoothed_rate)
        * (1 / F.col("order_count") + 1 / baseline_orders)
    )
    return counts.select(
        "issue",
        "week_start",
        "order_count",
        "affected_orders",
        (F.col("affected_orders") / F.col("order_count")).alias("rate"),
        (baseline_affected / baseline_orders).alias("baseline_rate"),
        F.coalesce(
            (F.col("affected_orders") - 1) / F.col("order_count") > limit, F.lit(False)
        ).alias("is_alarm"),
    )
